from collections import Counter

import pytest
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    greatest,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from storecast.operators.frames import literal_table
from storecast.operators.joins import (
    SaltedJoin,
    hot_keys,
    join_lookup,
    measure_size_bytes,
)


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where half the rows are identical and some join keys are null."""
    is_hot = col("id") % 2 == 0
    key = when(is_hot, 1).when(col("id") % 101 != 0, col("id") % 401)
    return spark.range(8000, numPartitions=8).select(
        (~is_hot).alias("odd"), key.alias("k")
    )


@pytest.fixture
def lookup(spark):
    entries = [(key, f"v{key}") for key in range(350)] + [
        (1, "again"),
        (None, "no key"),
    ]
    return literal_table(spark, entries, "k int, v string")


def count_rows_by_key(df):
    return df.groupBy("k").agg(count("*").alias("row_count"))


def get_partition_sizes(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize("threshold", ["10m", "1KB", "-1"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_all_join_strategies_match_plain_join(set_option, rows, lookup, threshold, how):
    set_option("spark.sql.autoBroadcastJoinThreshold", threshold)
    joined_df = join_lookup(rows, lookup, ["k"], how)
    assert joined_df.columns[:2] == rows.columns
    expected_df = rows.join(lookup, "k", how).select(joined_df.columns)
    assert Counter(joined_df.collect()) == Counter(expected_df.collect())


def test_hot_key_is_distributed_across_partitions(set_option, rows, lookup):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_option("spark.sql.adaptive.enabled", "false")
    assert hot_keys(count_rows_by_key(rows), 8).collect() == [(1, 4010, 8)]
    partition_sizes = get_partition_sizes(join_lookup(rows, lookup, ["k"]))
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)


def test_null_keys_are_distributed_across_partitions(set_option, rows, lookup):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    mostly_null_df = rows.withColumn("k", when(col("odd"), col("k")))
    partition_sizes = get_partition_sizes(
        join_lookup(mostly_null_df, lookup, ["k"], "left")
    )
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)


def test_salted_join_replicates_lookup_rows_only_for_hot_keys(rows, lookup):
    salted_join = SaltedJoin.plan(count_rows_by_key(rows), ["k"], partitions=8)
    joined_df = salted_join.join(rows, lookup, spark_partition_id())
    value_partitions_df = (
        joined_df.withColumn("task", spark_partition_id())
        .select("v", "task")
        .distinct()
    )
    assert dict(
        value_partitions_df.groupBy("v").count().where("count > 1").collect()
    ) == {"v1": 8, "again": 8}


def test_hot_key_threshold_decreases_with_more_partitions(spark):
    key_counts_df = count_rows_by_key(
        spark.range(200_000).select(greatest("id", lit(9)).alias("k"))
    )
    assert hot_keys(key_counts_df, 8).collect() == []
    assert hot_keys(key_counts_df, 20_000).collect() == [(9, 10, 8)]


def test_measure_size_bytes_counts_uncompressed_strings_and_arrays(spark):
    ids_df = spark.range(100)
    assert measure_size_bytes(ids_df) < 2000
    assert (
        measure_size_bytes(ids_df.withColumn("text", repeat(lit("x"), 1000))) > 100_000
    )
    assert (
        measure_size_bytes(ids_df.withColumn("numbers", array_repeat("id", 1000)))
        > 800_000
    )


def test_rejects_join_types_incompatible_with_salting(rows, lookup):
    with pytest.raises(ValueError, match="full"):
        join_lookup(rows, lookup, ["k"], "full")


@pytest.mark.parametrize(("room", "is_sorted"), [(2**20, False), (10, True)])
def test_join_sorts_only_when_lookup_partition_exceeds_hash_join_limit(
    set_option, monkeypatch, capsys, rows, lookup, room, is_sorted
):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("storecast.operators.joins._MAX_HASHED_BYTES", room)
    join_lookup(rows, lookup, ["k"]).explain()
    assert ("Sort" in capsys.readouterr().out) == is_sorted
