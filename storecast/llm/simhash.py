"""SimHash fingerprints and neighbour search within a Hamming radius.

This module uses only built-in Spark functions, so no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    array_position,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    least,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from storecast.llm.frames import settle, unique_column_name, with_struct_fields

BITS = 64
MAX_TERM_WEIGHT = 16
# Entries that share a table key are split into cells of about this many fingerprints to compare.
CELL_SIZE = 128

_TERM = r"[\p{L}\p{M}\p{N}]+|\S"
_HALF = BITS // 2


def compute_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each document's ``keys`` and the 64-bit SimHash ``fingerprint`` of its full text.

    Terms are the distinct lowercased words and symbols. Each fingerprint bit is the weighted
    majority of that bit across the term hashes. Terms are weighted by length, capped at
    ``MAX_TERM_WEIGHT``: long words are rarer and more informative, and unlike corpus frequencies,
    lengths keep fingerprints comparable between runs.

    Null, empty or blank text has fingerprint 0, and tied bits are 0. Rows with equal keys,
    including nulls, are aggregated as one document, so duplicate rows produce a single result.
    All other columns are dropped.
    """
    key_cols = [f"key_{i}" for i in range(len(keys))]
    terms = array_distinct(regexp_extract_all(lower("text"), lit(_TERM), 0))
    terms_df = docs.select(*keys, explode_outer(terms)).toDF(*key_cols, "term")
    weight = least(coalesce(length("term"), lit(0)), lit(MAX_TERM_WEIGHT))
    terms_df = terms_df.select(
        *key_cols, xxhash64("term").alias("hash"), weight.alias("weight")
    )

    # Each sum packs the weights of two bits, 32 positions apart. Neither half can overflow, since
    # a text's total weight is at most its length. Each text is processed by a single task, so its
    # sums are complete before the shuffle.
    pair_mask = (1 << _HALF) + 1
    sum_exprs = (
        f"sum((shiftright(hash, {bit}) & {pair_mask}) * weight)" for bit in range(_HALF)
    )
    sums_df = terms_df.groupBy(*key_cols).agg(
        F.sum("weight").alias("total"),
        expr(f"array({', '.join(sum_exprs)})").alias("ayes"),
    )
    bit_weights = [f"ayes[{bit}] & {(1 << _HALF) - 1}" for bit in range(_HALF)]
    bit_weights += [f"shiftright(ayes[{bit}], {_HALF})" for bit in range(_HALF)]
    bit_exprs = (
        f"if(2 * ({bit_weight}) > total, shiftleft(1L, {bit}), 0L)"
        for bit, bit_weight in enumerate(bit_weights)
    )
    return sums_df.select(*key_cols, expr(" | ".join(bit_exprs))).toDF(
        *keys, "fingerprint"
    )


def distance(first: Column, second: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return bit_count(first.bitwiseXOR(second))


def hamming_similarity(first: Column, second: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - distance(first, second) / BITS


def table_masks(radius: int, key_blocks: int) -> list[int]:
    """Return a signed 64-bit mask that selects the key bits of each permuted table.

    The bits are split into ``radius + key_blocks`` blocks, and each combination of ``key_blocks``
    blocks is the key of one table. Fingerprints within the radius differ in at most ``radius``
    blocks, so they share a key in at least one table. Grouping by the masked bits is used instead
    of permuting and sorting.
    """
    n_blocks = radius + key_blocks
    if radius < 0 or key_blocks < 1 or n_blocks > BITS:
        raise ValueError(f"No tables for radius {radius} with {key_blocks} key blocks")
    bounds = [BITS * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [(1 << end) - (1 << start) for start, end in zip(bounds, bounds[1:])]
    masks = map(sum, combinations(block_masks, key_blocks))
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def _probe_tables(
    fingerprints_df: DataFrame, radius: int, key_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct fingerprints, and probe rows that list each neighbour once in ``near``."""
    distinct_df = fingerprints_df.where(col("fingerprint").isNotNull()).groupBy(
        "fingerprint"
    )
    distinct_df = settle(
        distinct_df.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    masks = array(
        *(lit(mask).cast("bigint") for mask in table_masks(radius, key_blocks))
    )
    fingerprint = col("fingerprint")
    entries_df = distinct_df.select("*", posexplode(masks).alias("table", "key"))
    entries_df = entries_df.withColumn("key", fingerprint.bitwiseAND(col("key")))

    cell_count = when(count("*") > 1, ceil(count("*") / CELL_SIZE))
    shared_keys_df = settle(
        entries_df.groupBy("table", "key").agg(cell_count.alias("cells")).dropna()
    )
    entries_df = settle(entries_df.join(shared_keys_df, ["table", "key"]))
    cells_df = entries_df.groupBy(
        "table", "key", pmod(xxhash64(fingerprint), "cells").alias("cell")
    ).agg(collect_list(struct("fingerprint", "doc_id", "copies")).alias("members"))
    cell_ids = explode(sequence(lit(0), col("cells") - 1))
    probes_df = entries_df.withColumn("cell", cell_ids).join(
        cells_df, ["table", "key", "cell"]
    )

    def is_first_match(candidate: Column) -> Column:
        """Check that the pair is within the radius and first shares a key in this table."""
        diff_bits = fingerprint.bitwiseXOR(candidate["fingerprint"])
        key_matches = transform(masks, lambda mask: diff_bits.bitwiseAND(mask) == 0)
        first_table = array_position(key_matches, True) - 1
        return bit_count(diff_bits).between(1, radius) & (first_table == col("table"))

    return distinct_df, probes_df.select(
        fingerprint, "doc_id", F.filter("members", is_first_match).alias("near")
    )


def find_near_pairs(
    fingerprints_df: DataFrame, radius: int = 3, key_blocks: int = 3
) -> DataFrame:
    """Return each pair of distinct fingerprints within ``radius`` bits once, with its ``distance``.

    Documents with the same fingerprint are represented by their smallest id: ``doc_id`` for
    ``fingerprint`` and ``other_id`` for the larger ``other_fingerprint``.
    """
    _, probes_df = _probe_tables(fingerprints_df, radius, key_blocks)
    fingerprint = col("fingerprint")
    other_fingerprint = col("other.fingerprint")
    pairs_df = probes_df.withColumn("other", explode("near")).where(
        fingerprint < other_fingerprint
    )
    return pairs_df.select(
        "doc_id",
        fingerprint,
        col("other.doc_id").alias("other_id"),
        other_fingerprint.alias("other_fingerprint"),
        distance(fingerprint, other_fingerprint).alias("distance"),
    )


def with_neighbours(
    fingerprints_df: DataFrame, radius: int = 3, key_blocks: int = 3
) -> DataFrame:
    """Add ``n_near``, the number of other rows within ``radius`` bits, and ``first_near_id``.

    ``first_near_id`` is the smallest ``doc_id`` within the radius, including the row's own. The
    search is exact and does not materialize a row per pair. Increasing ``key_blocks`` gives more
    tables with longer keys. Null fingerprints yield nulls, duplicate rows count as neighbours of
    each other, and existing columns with these names are replaced.
    """
    distinct_df, probes_df = _probe_tables(fingerprints_df, radius, key_blocks)
    neighbour_count = aggregate(
        col("near.copies"), lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    neighbours_df = probes_df.select(
        "fingerprint", array_min("near.doc_id"), neighbour_count
    )
    temp_col = unique_column_name(fingerprints_df, "near")
    stats = struct(
        (F.sum("copies") - 1).alias("n_near"), F.min("doc_id").alias("first_near_id")
    )
    stats_df = settle(
        distinct_df.union(neighbours_df)
        .groupBy("fingerprint")
        .agg(stats.alias(temp_col))
    )
    return with_struct_fields(
        fingerprints_df.join(stats_df, "fingerprint", "left"), col(temp_col)
    ).drop(temp_col)
