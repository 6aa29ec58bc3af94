"""Feature engineering: store attributes, date parts and holiday distances for each daily row."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, struct, var_pop, weekday

from storecast import schemas
from storecast.functions.dates import (
    date_parts,
    month_period,
    month_start,
    season,
    weekend_flag,
)
from storecast.functions.labels import holiday_name
from storecast.operators.frames import union_with_source
from storecast.operators.holidays import holiday_dates, holiday_distances
from storecast.operators.joins import join_lookup, join_stores
from storecast.runtime import checkpoint, run_concurrently

# Model features, in feature matrix order. The customer count is excluded because it is not
# known at prediction time.
NUMERIC_FEATURES = (
    "store_id",
    "day_of_week",
    "days_to_a",
    "school_holiday",
    "days_after_a",
    "days_to_b",
    "days_after_b",
    "days_to_c",
    "days_after_c",
    "is_open",
    "promo",
    "promo2",
    "promo2_since_week",
    "promo2_since_year",
    "sale_year",
    "sale_month",
    "sale_day",
    "week_of_year",
    "is_weekend",
    "competition_distance",
    "competition_open_since_month",
    "competition_open_since_year",
)
CATEGORICAL_FEATURES = (
    "store_type",
    "assortment",
    "state_holiday",
    "promo_interval",
    "month_period",
)
STORE_FEATURES = tuple(schemas.STORES.names)
DAY_FEATURES = tuple(
    name
    for name in (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
    if name not in STORE_FEATURES
)

_DAY_FLAGS = ("day_of_week", "is_open", "promo", "state_holiday", "school_holiday")
# These columns uniquely determine all ``DAY_FEATURES``.
DAY_KEY = ("sale_date", *_DAY_FLAGS)
_DERIVED_COLUMNS = (
    *(
        "sale_year",
        "sale_month",
        "sale_day",
        "week_of_year",
        "is_weekend",
        "month_period",
    ),
    *(
        "days_to_a",
        "days_to_b",
        "days_to_c",
        "days_after_a",
        "days_after_b",
        "days_after_c",
    ),
)


def with_calendar_columns(days: DataFrame) -> DataFrame:
    """Add all date parts, the weekend flag and the holiday name for exploratory analysis."""
    return days.withColumns(
        {
            **date_parts("sale_date"),
            "weekday_index": weekday("sale_date"),
            "month_start": month_start("sale_date"),
            "month_period": month_period("sale_date"),
            "season": season("sale_date"),
            "is_weekend": weekend_flag("day_of_week"),
            "holiday_name": holiday_name(col("state_holiday")),
        }
    )


def union_history_and_horizon(history: DataFrame, horizon: DataFrame) -> DataFrame:
    """Union history and horizon, recording each row's source in the ``dataset`` column."""
    days = union_with_source({"history": history, "horizon": horizon}, "dataset")
    return days.select("dataset", "row_id", *history.columns)


def date_features(days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute and checkpoint the date-only features, with one row per distinct date."""
    date_columns = {
        **date_parts("sale_date"),
        "month_period": month_period("sale_date"),
    }
    return checkpoint(holiday_distances(days, calendar).withColumns(date_columns))


def with_date_features(days: DataFrame, date_lookup: DataFrame) -> DataFrame:
    """Add ``date_features`` and the weekend flag, preserving partitioning and row order."""
    # Safe to broadcast: the lookup has only one row per calendar date.
    joined = days.join(broadcast(date_lookup), "sale_date")
    enriched = joined.withColumn("is_weekend", weekend_flag("day_of_week"))
    return enriched.select(*days.columns, *_DERIVED_COLUMNS)


def build_features(
    days: DataFrame, stores: DataFrame, calendar: DataFrame, is_long: bool = False
) -> DataFrame:
    """Add all features to the daily rows of known stores, without imputation or scaling."""
    return with_date_features(
        join_stores(days, stores, is_long), date_features(days, calendar)
    )


def filter_known_stores(
    days: DataFrame, store_counts: DataFrame, stores: DataFrame
) -> DataFrame:
    """Filter daily rows to known stores without adding any columns.

    ``store_counts`` must contain every store ID in ``days``. An anti join is used because the
    unknown stores are usually few enough to broadcast, even when the known stores are not.
    """
    unknown_ids = (
        store_counts.select("store_id").distinct().join(stores, "store_id", "left_anti")
    )
    non_null_days = days.dropna(subset="store_id")
    return join_lookup(
        non_null_days, checkpoint(unknown_ids), ["store_id"], "left_anti"
    )


def _count_rows(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(count("*").alias("row_count"))


def _count_days(rows: DataFrame, *keys: str) -> DataFrame:
    sales = col("sales").cast("double")
    sales_stats = struct(
        count(sales).alias("count"),
        avg(sales).alias("mean"),
        var_pop(sales).alias("variance"),
        F.min(sales).alias("low"),
        F.max(sales).alias("high"),
    )
    return rows.groupBy(*keys).agg(
        count("*").alias("row_count"), sales_stats.alias("sales")
    )


def _checkpoint_all(*tables: DataFrame) -> list[DataFrame]:
    return run_concurrently(
        tables[0].sparkSession, *(partial(checkpoint, table) for table in tables)
    )


@dataclass(frozen=True)
class FeatureSet:
    """Feature ``rows`` with two small aggregate tables describing each feature's distribution.

    Each feature depends either on the store alone or on the date and daily flags. ``per_store``
    and ``per_day`` hold the respective features with a ``row_count``. ``per_day`` also holds
    sales statistics.
    """

    rows: DataFrame
    per_store: DataFrame
    per_day: DataFrame

    @classmethod
    def of_rows(cls, features: DataFrame) -> FeatureSet:
        """Build from complete feature rows. Checkpoint them first, as they are scanned twice."""
        counts = _count_rows(features, *STORE_FEATURES), _count_days(
            features, *DAY_FEATURES
        )
        return cls(features, *_checkpoint_all(*counts))

    @classmethod
    def of_merged(cls, merged: DataFrame) -> FeatureSet:
        """Build from daily rows already joined to stores. Call ``dated`` to add date features."""
        counts = _count_rows(merged, *STORE_FEATURES), _count_days(
            merged, "sale_date", *_DAY_FLAGS
        )
        return cls(merged, *_checkpoint_all(*counts))

    @classmethod
    def of_days(cls, days: DataFrame, stores: DataFrame) -> FeatureSet:
        """Build like ``of_merged``, but aggregate the rows of known stores before the join."""
        per_store = _count_rows(days, "store_id").join(stores, "store_id")
        merged = join_stores(days, stores, is_long=True)
        return cls(merged, *_checkpoint_all(per_store, _count_days(days, *DAY_KEY)))

    @classmethod
    def of_inputs(
        cls, history: DataFrame, horizon: DataFrame, stores: DataFrame
    ) -> FeatureSet:
        """Build features for history and horizon with a shared schema and holiday calendar.

        Daily rows are aggregated before any columns are joined to them. The calendar and dates
        are derived from the per-day aggregates, so the rows need only one more scan.
        """
        days = union_history_and_horizon(history, horizon).drop("customers")
        # Join each dataset separately so that one can be read without scanning the other.
        joins = (
            partial(join_stores, df, stores)
            for df in (history.drop("customers"), horizon)
        )
        merged = union_history_and_horizon(
            *run_concurrently(history.sparkSession, *joins)
        )
        counts = checkpoint(_count_rows(days, "dataset", "store_id"))
        per_day = _count_days(
            filter_known_stores(days, counts, stores), "dataset", *DAY_KEY
        )
        per_day, per_store = _checkpoint_all(per_day, counts.join(stores, "store_id"))
        return cls(merged, per_store, per_day).dated(holiday_dates(per_day))

    def dated(self, calendar: DataFrame) -> FeatureSet:
        """Add the date and holiday features, using the given holiday calendar."""
        date_lookup = date_features(self.per_day, calendar)
        rows, per_day = (
            with_date_features(df, date_lookup) for df in (self.rows, self.per_day)
        )
        return FeatureSet(rows, self.per_store, per_day)

    def only(self, dataset: str) -> FeatureSet:
        """Filter a combined feature set to its ``history`` or ``horizon`` dataset."""
        tables = (self.rows, self.per_store, self.per_day)
        return FeatureSet(*(table.where(col("dataset") == dataset) for table in tables))


def summarize_days_with_sales(
    history: DataFrame, stores: DataFrame
) -> tuple[DataFrame, FeatureSet, DataFrame]:
    """Return known stores' rows with sales, their ``FeatureSet.of_days`` and the holiday calendar.

    Takes two scans in total. Rows with null sales contribute only to the calendar.
    """
    has_sales = col("row_count") > 0
    counts = checkpoint(
        history.groupBy("store_id").agg(count("sales").alias("row_count"))
    )
    known_store_days = filter_known_stores(history, counts, stores)
    per_store = counts.where(has_sales).join(stores, "store_id")
    per_store, per_day = _checkpoint_all(
        per_store, _count_days(known_store_days, *DAY_KEY)
    )
    days = known_store_days.dropna(subset="sales")
    per_day_sales = per_day.withColumn("row_count", col("sales.count")).where(has_sales)
    feature_set = FeatureSet(
        join_stores(days, stores, is_long=True), per_store, per_day_sales
    )
    return days, feature_set, holiday_dates(per_day)
