import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from storecast import schemas
from storecast.models import training_rows
from storecast.models.training_rows import PartitionConfig, build_balanced_rows
from storecast.runtime import checkpoint
from tests.samples import create_dataframe, make_sales_records

REGULAR_ROWS = [
    row for store in range(60) for row in make_sales_records(range(100), store)
]
DUPLICATE_ROWS = (
    make_sales_records([7], 3) * 4001 + make_sales_records([None], 4) * 1500
)


@pytest.fixture
def laid_out(spark, monkeypatch):
    monkeypatch.setattr(training_rows, "_SHORTEST_RUN", 10)
    stores_df = create_dataframe(
        spark, [{"store_id": store} for store in range(1, 60)], schemas.STORES
    )

    def build_rows(records, input_partitions=3, config=PartitionConfig()):
        history_df = create_dataframe(spark, records, schemas.HISTORY).repartition(
            input_partitions
        )
        return build_balanced_rows(checkpoint(history_df), stores_df, config)

    return build_rows


def collect_with_partition_id(df):
    return df.withColumn("task", spark_partition_id()).collect()


def test_unskewed_history_is_shuffled_once_without_aggregation(laid_out, capsys):
    laid_out(REGULAR_ROWS + REGULAR_ROWS[:500]).explain()
    plan = capsys.readouterr().out
    assert "Aggregate" not in plan and len(re.findall(r"\bExchange ", plan)) == 2


def test_only_heavily_duplicated_buckets_are_flagged_as_skewed(spark):
    stats = training_rows._HistoryStats.of(
        create_dataframe(spark, REGULAR_ROWS + DUPLICATE_ROWS, schemas.HISTORY)
    )
    assert sum(stats.per_bucket) == len(REGULAR_ROWS + DUPLICATE_ROWS)
    assert [len(stats.crowded(threshold)) for threshold in (100, 2000, 5000)] == [
        2,
        1,
        0,
    ]


def test_duplicates_are_preserved_and_balanced_across_partitions(laid_out):
    rows = collect_with_partition_id(laid_out(REGULAR_ROWS + DUPLICATE_ROWS))
    expected_rows = (row for row in REGULAR_ROWS + DUPLICATE_ROWS if row["store_id"])
    columns = ("store_id", "sale_date", "sales")
    assert Counter(tuple(row[column] for column in columns) for row in rows) == Counter(
        tuple(row[column] for column in columns) for row in expected_rows
    )
    assert max(Counter(row.task for row in rows).values()) < 1.75 * len(rows) / 8


def test_partitioning_and_row_order_are_deterministic(laid_out):
    records = REGULAR_ROWS + DUPLICATE_ROWS
    config = PartitionConfig(partitions=2, rows_per_partition=1000)
    rows = collect_with_partition_id(laid_out(records, 1, config))
    assert rows == collect_with_partition_id(laid_out(records[::-1], 12, config))
    assert rows[-1].task == 2 + len(records) // 1000 - 1
