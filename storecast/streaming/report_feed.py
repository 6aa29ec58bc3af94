"""Streaming jobs over the daily report feed, which includes corrections and duplicates."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_min,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    posexplode,
)
from pyspark.sql.types import StructType

from storecast.operators.corrections import daily_totals, winning_reports
from storecast.operators.joins import join_stores
from storecast.operators.outliers import Fences, exact_fences, winsorize
from storecast.operators.series import with_growth
from storecast.plans.restatement import ReportLedger
from storecast.runtime import checkpoint
from storecast.schemas import MEASURES, STORE_DAY
from storecast.sources import files
from storecast.sources.stored_tables import (
    DEFAULT_PARTITION_DAYS,
    AppendOnlyTable,
    date_partitioned_table,
)
from storecast.streaming.job import (
    DEFAULT_BUCKETS,
    StreamJob,
    upsert_by_date,
    store_bucketed_table,
    year_partitioned_table,
)


class DailyTotals(StreamJob):
    """Aggregate chain-wide sales and customers by date, using the latest report per store-day."""

    _SCHEMA = (
        "sale_date date, store_count bigint, total_sales bigint, total_customers bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        partition_days: int = DEFAULT_PARTITION_DAYS,
    ) -> None:
        super().__init__(job_dir)
        self._ledger = ReportLedger(spark, f"{job_dir}/winning_reports", partition_days)
        self._totals = year_partitioned_table(spark, f"{job_dir}/totals", self._SCHEMA)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def upsert_totals(latest_df: DataFrame) -> None:
            upsert_by_date(self._totals, daily_totals(latest_df))

        self._ledger.apply_and_publish(batch_df, upsert_totals)

    def read(self) -> DataFrame:
        return self._totals.read()


class GrowthRates(StreamJob):
    """Maintain each store's sales growth relative to its previous reported day.

    A late-arriving day also updates the growth rate of the next reported day.

    The table is partitioned by date. A store's previous and next day can be arbitrarily far away,
    so an index table lists the partitions in which each store has sales. A batch reads only its
    own partitions and these neighbours, and recomputes only the affected stores.
    """

    _SCHEMA = (
        "store_id bigint, sale_date date, sales bigint, previous_date date, growth_rate double, "
        "report_id bigint, received_at timestamp_ntz"
    )
    _REPORT = (*STORE_DAY, "sales", "report_id", "received_at")

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        partition_days: int = DEFAULT_PARTITION_DAYS,
    ) -> None:
        super().__init__(job_dir)
        schema = StructType.fromDDL(self._SCHEMA)
        index_ddl = "store_id bigint, parts array<bigint>"
        self._days = date_partitioned_table(
            spark, f"{job_dir}/growth", schema, partition_days
        )
        self._listing = store_bucketed_table(
            spark, f"{job_dir}/listing", index_ddl, DEFAULT_BUCKETS
        )

    def _stores_after(self, batch_df: DataFrame, latest_df: DataFrame) -> DataFrame:
        """Return the updated partition index for each store in the batch.

        ``changed`` lists the store's partitions in the batch, and ``parts`` lists all partitions
        in which it has sales once the batch is applied.
        """
        partition_set = collect_set(self._days.partition_of.cast("bigint"))
        changed_df = batch_df.groupBy("store_id").agg(partition_set.alias("changed"))
        with_sales_df = (
            latest_df.dropna(subset="sales")
            .groupBy("store_id")
            .agg(partition_set.alias("filled"))
        )
        index_df = self._listing.read(self._listing.partitions_of(batch_df))
        unchanged_partitions = array_except(coalesce("parts", array()), "changed")
        current_partitions = array_union(
            unchanged_partitions, coalesce("filled", array())
        )
        joined_df = changed_df.join(with_sales_df, "store_id", "left").join(
            index_df, "store_id", "left"
        )
        return checkpoint(
            joined_df.select("store_id", "changed", current_partitions.alias("parts"))
        )

    @staticmethod
    def _concerned(index_df: DataFrame) -> DataFrame:
        """Return the (``store_id``, ``part``) pairs needed to recompute growth rates.

        ``revised`` is true for each changed partition and the store's next one. The previous
        partition is only read.
        """
        current = col("part")
        previous = array_max(F.filter("parts", lambda part: part < current))
        following = array_min(F.filter("parts", lambda part: part > current))
        neighbours = posexplode(array(previous, current, following)).alias(
            "place", "part"
        )
        exploded_df = (
            index_df.withColumn("part", explode("changed"))
            .select("store_id", neighbours)
            .dropna()
        )
        return exploded_df.groupBy("store_id", "part").agg(
            (F.max("place") > 0).alias("revised")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_partitions = self._days.partitions_of(batch_df)
        reports_df = self._days.read(batch_partitions).unionByName(
            batch_df.select(*self._REPORT), True
        )
        # Keep the latest report even with null sales, or a late older report could replace it.
        latest_df = checkpoint(winning_reports(reports_df))
        index_df = self._stores_after(batch_df, latest_df)
        affected_df = self._concerned(index_df)
        revised_by_partition = dict(
            affected_df.groupBy("part").agg(bool_or("revised")).collect()
        )
        revised_partitions = [
            part for part, is_revised in revised_by_partition.items() if is_revised
        ]

        daily_df = latest_df.unionByName(
            self._days.read(revised_by_partition.keys() - batch_partitions)
        )
        daily_df = daily_df.withColumn("part", self._days.partition_of)
        revised_df = with_growth(
            daily_df.join(affected_df, ["store_id", "part"]), "sales"
        ).where("revised")
        unchanged_df = daily_df.where(col("part").isin(revised_partitions)).join(
            affected_df.where("revised"), ["store_id", "part"], "left_anti"
        )
        self._days.replace(
            revised_partitions,
            revised_df.unionByName(unchanged_df, allowMissingColumns=True),
        )
        # Update the index last, since a replayed batch gets the same result from the old index.
        self._listing.merge(
            index_df,
            lambda old, new: old.join(new, "store_id", "left_anti").union(
                new[old.columns]
            ),
        )

    def read(self) -> DataFrame:
        return (
            self._days.read()
            .where(col("sales").isNotNull())
            .drop("report_id", "received_at")
        )


def _load_or_compute_fences(history: DataFrame, path: str) -> Mapping[str, Fences]:
    """Return the history's outlier fences, persisted once so restarts clip to the same bounds."""

    def compute_fences() -> dict[str, dict]:
        return {
            name: asdict(fences)
            for name, fences in exact_fences(history, MEASURES).items()
        }

    saved_fences = files.get_or_create_json(history.sparkSession, path, compute_fences)
    return {name: Fences(**fields) for name, fields in saved_fences.items()}


class CleanedReports(StreamJob):
    """Deduplicate reports, winsorize them to the history's fences and join store attributes.

    Reports from unknown stores are dropped.
    """

    _SCHEMA = (
        "report_id bigint, store_id bigint, sale_date date, sales double, customers double, "
        "was_clipped boolean, store_type string, assortment string"
    )

    def __init__(self, history: DataFrame, stores: DataFrame, job_dir: str) -> None:
        super().__init__(job_dir)
        self._fences = _load_or_compute_fences(history, f"{job_dir}/fences.json")
        self._stores = stores.select("store_id", "store_type", "assortment")
        self._reports = AppendOnlyTable(
            history.sparkSession,
            f"{job_dir}/reports",
            StructType.fromDDL(self._SCHEMA),
            "report_id",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        outlier_flags = [
            ~fences.contain(col(name)) for name, fences in self._fences.items()
        ]
        flagged_df = self._reports.unseen(batch_df, batch_id).withColumn(
            "was_clipped", greatest(*outlier_flags, lit(False))
        )
        self._reports.append(
            join_stores(winsorize(flagged_df, self._fences), self._stores), batch_id
        )

    def read(self) -> DataFrame:
        return self._reports.read()
