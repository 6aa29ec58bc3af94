"""Incremental updates of stored tables from late-arriving and restated daily reports.

Every table is partitioned by date, and only the affected partitions are rewritten. Updates are
idempotent, and the result does not depend on how reports are batched or ordered.

A table initialized from the history records the source version as its ``origin``: any JSON value
that changes with the history, such as ``files.fingerprint``. If none is given, the rows are scanned
to compute a checksum. When the origin changes, the table is rebuilt from the new history and
retains the reports applied so far.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    last_day,
    lit,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from storecast import schemas
from storecast.functions.dates import year_month_key, month_start
from storecast.operators.corrections import (
    apply_reports,
    monthly_totals,
    restated_monthly_totals,
    winning_reports,
)
from storecast.operators.joins import join_lookup
from storecast.runtime import checkpoint, run_concurrently
from storecast.sources.stored_tables import (
    DEFAULT_PARTITION_DAYS,
    PartitionedMergeTable,
    date_partitioned_table,
)

_STORE_MONTH_KEYS = ["store_id", "month_start"]
_MONTHLY_TOTALS_SCHEMA = "store_id bigint, month_start date, row_count bigint, total_sales bigint, refreshed boolean"


def _compute_checksum(history: DataFrame) -> str:
    row_hash = xxhash64(to_json(struct("*")))
    return str(history.agg(F.sum(row_hash.cast("decimal(28)"))).first()[0])


def _in_months(months: Collection[int]) -> Column:
    """Build a ``sale_date`` filter for the months, using ranges for Parquet predicate pushdown."""
    start_exprs = (f"make_date({month // 100}, {month % 100}, 1)" for month in months)
    return expr(
        " OR ".join(
            f"sale_date BETWEEN {start} AND last_day({start})" for start in start_exprs
        )
    )


class RestatedHistory:
    """The sales history, with each reported store-day replaced by its deduplicated report."""

    def __init__(
        self,
        history: DataFrame,
        table_dir: str,
        origin: Any = None,
        partition_days: int = DEFAULT_PARTITION_DAYS,
    ) -> None:
        spark = history.sparkSession
        self._table = date_partitioned_table(
            spark, table_dir, schemas.DAY_REPORTS, partition_days
        )
        origin = origin or _compute_checksum(history)
        stored_origin = self._table.origin
        if stored_origin is None:
            empty_reports = self._table.read()
            self._table.rebuild(
                history.unionByName(empty_reports, allowMissingColumns=True), origin
            )
        elif stored_origin != origin:
            applied_reports = self._table.read().where(col("report_id").isNotNull())
            self._table.rebuild(apply_reports(history, applied_reports), origin)

    def apply(self, reports: DataFrame) -> None:
        """Upsert reports into the stored table."""
        self._table.merge(reports, apply_reports)

    def read(self) -> DataFrame:
        """Read the table. ``report_id`` identifies the applied report, or is null if none."""
        return self._table.read().select(*schemas.HISTORY.names, "report_id")


class ReportLedger:
    """A table of the reports received so far, deduplicated by store and date."""

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        partition_days: int = DEFAULT_PARTITION_DAYS,
    ) -> None:
        self._table = date_partitioned_table(
            spark, table_dir, schemas.DAY_REPORTS, partition_days
        )

    def apply(self, reports: DataFrame) -> list[int]:
        """Upsert reports and return the affected partitions."""
        return self._table.merge(
            reports,
            lambda existing, updates: winning_reports(existing.unionByName(updates)),
        )

    def apply_and_publish(
        self, reports: DataFrame, publish: Callable[[DataFrame], None]
    ) -> None:
        """Upsert reports and concurrently ``publish`` the affected partitions, deduplicated.

        If interrupted, retrying with the same reports produces the same deduplicated rows.
        """
        if affected_partitions := self._table.partitions_of(reports):
            deduped_reports = checkpoint(
                winning_reports(
                    self._table.read(affected_partitions).unionByName(reports)
                )
            )
            overwrite_partitions = partial(
                self._table.replace, affected_partitions, deduped_reports
            )
            run_concurrently(
                self._table.spark,
                overwrite_partitions,
                partial(publish, deduped_reports),
            )

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the deduplicated reports from the given partitions, or from all by default."""
        return self._table.read(partitions)

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the partitions that cover the dates in ``df``."""
        return self._table.partitions_of(df)


class MonthlyTotals:
    """Monthly sales totals per store, recomputed only for store-months affected by reports."""

    def __init__(self, history: DataFrame, base_dir: str, origin: Any = None) -> None:
        spark = history.sparkSession
        self._history = history.select(*schemas.STORE_DAY, "sales")
        self._ledger = ReportLedger(spark, f"{base_dir}/winning_reports")
        self._totals = PartitionedMergeTable(
            spark,
            f"{base_dir}/totals",
            StructType.fromDDL(_MONTHLY_TOTALS_SCHEMA),
            "month",
            year_month_key("month_start"),
        )
        origin = origin or _compute_checksum(self._history)
        stored_origin = self._totals.origin
        if stored_origin != origin:
            totals = monthly_totals(history).withColumn("refreshed", lit(False))
            if stored_origin is not None:
                totals = self._refreshed(
                    totals, self._store_months(self._ledger.read())
                )
            self._totals.rebuild(totals, origin)

    @staticmethod
    def _store_months(reports: DataFrame) -> DataFrame:
        store_months = reports.select(
            "store_id", month_start("sale_date").alias("month_start")
        )
        return checkpoint(store_months.distinct())

    def _refreshed(self, totals: DataFrame, affected_keys: DataFrame) -> DataFrame:
        """Return ``totals`` with the affected store-months recomputed from history and reports."""
        months = self._totals.partitions_of(affected_keys)
        if not months:
            return totals
        date_col = explode(sequence("month_start", last_day("month_start"))).alias(
            "sale_date"
        )
        dates_df = affected_keys.select("month_start").distinct().select(date_col)
        deduped_reports = self._ledger.read(self._ledger.partitions_of(dates_df))
        daily_df = (
            self._history.unionByName(deduped_reports, allowMissingColumns=True)
            .where(_in_months(months))
            .withColumn("month_start", month_start("sale_date"))
        )
        affected_df = join_lookup(
            daily_df, affected_keys, _STORE_MONTH_KEYS, "left_semi"
        )
        updated_totals = restated_monthly_totals(affected_df).withColumn(
            "refreshed", lit(True)
        )
        return totals.join(affected_keys, _STORE_MONTH_KEYS, "left_anti").unionByName(
            updated_totals
        )

    def apply(self, reports: DataFrame) -> None:
        """Upsert reports and recompute the affected store-months."""
        self._ledger.apply(reports)
        self._totals.merge(self._store_months(reports), self._refreshed)

    def read(self) -> DataFrame:
        """Read the totals. ``refreshed`` is true if any report affected the store-month."""
        return self._totals.read()
