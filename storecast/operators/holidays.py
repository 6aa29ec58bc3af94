"""State holiday calendars, distances to holidays, and before/during/after holiday periods.

Window functions here operate on distinct dates, so window size is bounded by the date range
regardless of row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    date_from_unix_date,
    datediff,
    desc,
    explode,
    get,
    lag,
    lead,
    lit,
    nullif,
    posexplode_outer,
    row_number,
    sequence,
    transform,
    unix_date,
    when,
    zeroifnull,
)

from storecast.functions.dates import date_bit, date_block
from storecast.functions.labels import HOLIDAY_NAMES
from storecast.operators.frames import literal_table
from storecast.operators.subtotals import grouped_mean
from storecast.schemas import STORE_DAY

HOLIDAY_CODES = tuple(HOLIDAY_NAMES)
PERIOD_COLUMNS = {"a": "public_period", "b": "easter_period", "c": "christmas_period"}
PERIODS = ("before", "during", "after")
REGULAR = "Regular"


def _period_label(period: str, code: str) -> str:
    return f"{period.title()} {HOLIDAY_NAMES[code]}"


def _filter_holiday_rows(days: DataFrame) -> DataFrame:
    return days.where(col("state_holiday").isin(*HOLIDAY_CODES)).withColumnsRenamed(
        {"state_holiday": "holiday_type", "sale_date": "holiday_date"}
    )


def holiday_dates(
    days: DataFrame, stores: DataFrame | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct ``holiday_type`` and ``holiday_date`` pairs across all stores.

    If ``stores`` is given, only their rows are used. ``by`` builds a separate calendar per group.
    """
    holidays = _filter_holiday_rows(days)
    calendar_cols = [*by, "holiday_type", "holiday_date"]
    if stores is not None:
        holidays = (
            holidays.select("store_id", *calendar_cols)
            .distinct()
            .join(stores, "store_id")
        )
    return holidays.select(*calendar_cols).distinct()


def holiday_calendar(days: DataFrame) -> DataFrame:
    """Rank the dates of each holiday type and of ``any``, counting the stores observing each."""
    per_store_day = (
        _filter_holiday_rows(days)
        .groupBy("store_id", "holiday_date")
        .agg(
            *(
                bool_or(col("holiday_type") == code).alias(code)
                for code in HOLIDAY_CODES
            )
        )
    )
    holiday_types = array(
        lit("any"), *(when(col(code), code) for code in HOLIDAY_CODES)
    )
    rank = row_number().over(Window.partitionBy("holiday_type").orderBy("holiday_date"))
    return (
        per_store_day.select(
            explode(holiday_types).alias("holiday_type"), "holiday_date"
        )
        .where(col("holiday_type").isNotNull())
        .groupBy("holiday_type", "holiday_date")
        .agg(count("*").alias("store_count"))
        .select("holiday_type", "holiday_date", rank.alias("date_rank"), "store_count")
    )


def holiday_distances(
    days: DataFrame, calendar: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``days_to_X`` and ``days_after_X`` per distinct date, for each holiday code X.

    ``days_to_X`` is the number of days until the nearest holiday: 0 on the holiday, -1 if the
    nearest one is in the past (ties resolve to the past), and 0 if there are no holidays.
    ``days_after_X`` is the number of days since the latest strictly earlier holiday, or 0 if
    there is none.

    Implemented as an as-of join: dates and holidays are unioned into one timeline per code, and
    running windows find the closest holiday on either side of each date.
    """
    dates = (
        days.select(*by, "sale_date")
        .distinct()
        .withColumn("holiday_type", explode(lit(list(HOLIDAY_CODES))))
    )
    holidays = calendar.withColumn("sale_date", col("holiday_date"))
    timeline = dates.unionByName(holidays, allowMissingColumns=True)

    # Nulls sort first ascending and last descending, so a same-day holiday counts as the next one.
    window = Window.partitionBy(*by, "holiday_type").rowsBetween(
        Window.unboundedPreceding, 0
    )
    prev_date = F.max("holiday_date").over(window.orderBy("sale_date", "holiday_date"))
    next_date = F.min("holiday_date").over(
        window.orderBy(desc("sale_date"), desc("holiday_date"))
    )
    date_diffs = timeline.withColumns(
        {
            "since": datediff("sale_date", prev_date),
            "until": datediff(next_date, "sale_date"),
        }
    ).where(col("holiday_date").isNull())

    since, until = col("since"), col("until")
    distances = {
        "days_to": when(since.isNull() | (until < since), zeroifnull(until)).otherwise(
            -1
        ),
        "days_after": zeroifnull(since),
    }
    return date_diffs.groupBy(*by, "sale_date").agg(
        *(
            F.max(when(col("holiday_type") == code, distance)).alias(f"{name}_{code}")
            for name, distance in distances.items()
            for code in HOLIDAY_CODES
        )
    )


def _flags_from_date_bitmaps(history: DataFrame) -> DataFrame:
    """Compute ``holiday_flags`` without extra aggregates.

    Each store's dates are grouped and sorted as bitmaps, with 64 days per row.
    """
    sale_date = col("sale_date")
    bit = date_bit("sale_date")

    def has_date(bitmap_col: str, date: Column | str) -> Column:
        return col(bitmap_col).bitwiseAND(date_bit(date)) != 0

    def holiday_bitmap(code: str) -> Column:
        return bit_or(when(col("state_holiday") == code, bit).otherwise(0)).alias(code)

    blocks = history.groupBy("store_id", date_block(sale_date).alias("block")).agg(
        F.min(sale_date).alias("first"),
        F.max(sale_date).alias("last"),
        bit_or(bit).alias("recorded"),
        *map(holiday_bitmap, HOLIDAY_CODES),
    )
    block_window = Window.partitionBy("store_id").orderBy("block")
    boundary_flags, flags = {}, {}
    for code in HOLIDAY_CODES:
        boundary_flags[f"next_{code}"] = lead(has_date(code, "first")).over(
            block_window
        )
        boundary_flags[f"previous_{code}"] = lag(has_date(code, "last")).over(
            block_window
        )
        flags[f"before_{code}"] = coalesce(has_date(code, "next"), f"next_{code}")
        flags[f"during_{code}"] = has_date(code, sale_date)
        flags[f"after_{code}"] = coalesce(
            has_date(code, "previous"), f"previous_{code}"
        )
    epoch_days = sequence(unix_date("first"), unix_date("last"))
    date_range = transform(epoch_days, lambda epoch_day: date_from_unix_date(epoch_day))
    dates = F.filter(date_range, lambda date: has_date("recorded", date))
    pos = col("place")
    return (
        blocks.withColumns(boundary_flags)
        .withColumn("dates", dates)
        .select("*", posexplode_outer("dates").alias("place", "sale_date"))
        .withColumns({"previous": get("dates", pos - 1), "next": get("dates", pos + 1)})
        .select(
            *STORE_DAY,
            *(flag.eqNullSafe(True).alias(name) for name, flag in flags.items()),
        )
    )


def holiday_flags(history: DataFrame, *day_aggregates: Column) -> DataFrame:
    """Compute ``before_X``, ``during_X`` and ``after_X`` per store-day, for each holiday code X.

    A day is a holiday if any of its rows is marked as one. Before and after refer to the store's
    adjacent recorded dates, regardless of gaps. ``day_aggregates`` are computed per store-day in
    the same aggregation.
    """
    if not day_aggregates:
        return _flags_from_date_bitmaps(history)
    date_window = Window.partitionBy("store_id").orderBy("sale_date")
    holiday_aggregates, flags = [], {}
    for code in HOLIDAY_CODES:
        holiday_aggregates.append(
            bool_or(col("state_holiday").eqNullSafe(code)).alias(code)
        )
        flags[f"before_{code}"] = lead(code, 1, False).over(date_window)
        flags[f"during_{code}"] = col(code)
        flags[f"after_{code}"] = lag(code, 1, False).over(date_window)
    days = history.groupBy(*STORE_DAY).agg(*day_aggregates, *holiday_aggregates)
    return days.withColumns(flags).drop(*HOLIDAY_CODES)


def holiday_periods(history: DataFrame, *day_aggregates: Column) -> DataFrame:
    """Convert ``holiday_flags`` to one label per holiday, e.g. ``Before Christmas`` or ``Regular``.

    Precedence is After, then During, then Before, so the second day of a holiday is After.
    """

    def build_label(code: str) -> Column:
        candidates = (
            when(col(f"{period}_{code}"), _period_label(period, code))
            for period in reversed(PERIODS)
        )
        return coalesce(*candidates, lit(REGULAR))

    return (
        holiday_flags(history, *day_aggregates)
        .withColumns(
            {column: build_label(code) for code, column in PERIOD_COLUMNS.items()}
        )
        .drop(*(f"{period}_{code}" for code in HOLIDAY_CODES for period in PERIODS))
    )


def daily_subtotal_aggregates() -> list[Column]:
    """Return the per-store-day aggregates that ``period_sales`` needs to compute its means."""
    return [
        count("*").alias("row_count"),
        F.sum(col("sales").cast("double")).alias("sales"),
        count("sales").alias("sales_count"),
    ]


def period_sales(store_days: DataFrame) -> DataFrame:
    """Compute ``holiday_period_sales`` from precomputed ``holiday_periods``.

    ``store_days`` must include the ``daily_subtotal_aggregates`` columns.
    """
    labels = [
        _period_label(period, code) for code in HOLIDAY_CODES for period in PERIODS
    ]
    period_lookup = literal_table(
        store_days.sparkSession,
        [(label, order) for order, label in enumerate(labels, start=1)],
        "period_label string, period_order int",
    )
    labelled = store_days.withColumn(
        "period_label", explode(array(*PERIOD_COLUMNS.values()))
    )
    means = grouped_mean(
        labelled, "sales", period_label=nullif("period_label", lit(REGULAR))
    )
    return period_lookup.join(means, "period_label", "left").fillna({"row_count": 0})


def holiday_period_sales(history: DataFrame) -> DataFrame:
    """Compute mean sales before, during and after each holiday. Always returns nine rows."""
    return period_sales(holiday_periods(history, *daily_subtotal_aggregates()))
