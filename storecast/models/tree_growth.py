"""Train a bagged forest on a large sales history, one level of all trees per Spark job.

The algorithm follows MLlib (Panda et al., 2009): Poisson bootstrap weights, 32 bins per numeric
feature, and at each node the split that most reduces squared error. MLlib stores 50 weights per
row and adds each row to a histogram per tree and feature. Here every feature depends only on the
store or only on the day, so each task pre-aggregates its rows by store and by day and adds only
those totals to the histograms. Weights are derived from a row's values and never stored. Only the
best splits are collected to the driver.

Rows are binned map-side and shuffled once, compressed, which co-locates duplicate rows.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    floor,
    isnull,
    lead,
    lit,
    pmod,
    row_number,
    shiftleft,
    when,
    xxhash64,
)

from storecast.models.encoding import LABEL, FeatureEncoding, Moments
from storecast.models.levels import MAX_BROADCAST_BYTES
from storecast.models.training_rows import LazyTrainingSet
from storecast.operators.features import (
    CATEGORICAL_FEATURES,
    DAY_FEATURES,
    DAY_KEY,
    NUMERIC_FEATURES,
    STORE_FEATURES,
    FeatureSet,
)
from storecast.operators.frames import explode_labels
from storecast.operators.joins import join_stores, measure_size_bytes
from storecast.runtime import checkpoint, run_concurrently, session_setting, settle

MAX_BINS = 32

_SIDES = {"store_bins": STORE_FEATURES, "day_bins": DAY_FEATURES}
_ROWS_PER_BLOCK = 1_000_000
_ROWS_PER_TASK = 10_000_000
_ROWS_PER_PACK = 500_000
# Sized so that a chunk's bootstrap weights for all trees fit in the CPU cache.
_ROWS_AT_ONCE = 2048
_CELLS_AT_ONCE = 16_384
# Approximate histogram memory limit per task. Trees are trained in groups that fit within it.
_HISTOGRAM_BYTES = 96 * 1024**2
_SPLITS = "tree long, leaf long, feature string, bin long, total array<double>, left array<double>"
_PACKED = "slot int, size long, block binary"
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# Inverse CDF lookup table that maps a uniform 16-bit draw to a Poisson(1) count.
_COUNTS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)

# Root-to-leaf path, with one (feature, bin, is_left) tuple per split.
Path = tuple[tuple[str, int, bool], ...]
# Maps each feature to the location of its packed bin: (bigint column, bit offset, bit width).
BitFields = Mapping[str, tuple[str, int, int]]


@dataclass
class TreeNode:
    """A tree node. ``sums`` holds the count, sum and sum of squares of the sampled sales.

    A numeric split sends bins up to and including ``bin`` to the left child. A categorical split
    sends every level except ``bin`` to the left child.
    """

    path: Path = ()
    sums: tuple[float, ...] = (0.0, 0.0, 0.0)
    feature: str | None = None
    bin: int = 0
    children: tuple[TreeNode, ...] = ()

    def leaves(self) -> list[TreeNode]:
        """Return the leaves of this subtree, from left to right."""
        return [leaf for child in self.children for leaf in child.leaves()] or [self]

    def add_up(self) -> tuple[float, ...]:
        """Recompute the sums of all internal nodes from the leaves and return this node's sums."""
        if self.children:
            self.sums = tuple(np.add(*(child.add_up() for child in self.children)))
        return self.sums

    def down_to(self, depth: int) -> TreeNode:
        """Return a copy of the tree truncated to ``depth``."""
        children = (
            tuple(child.down_to(depth - 1) for child in self.children) if depth else ()
        )
        return replace(self, children=children)


def find_bin_thresholds(
    features: FeatureSet, encoding: FeatureEncoding
) -> dict[str, list[float]]:
    """Return the midpoints that split each numeric feature into roughly equal-frequency bins."""

    def unpivot_numeric(counts_df: DataFrame, names: Iterable[str]) -> DataFrame:
        filled = {
            name: coalesce(
                col(name).cast("double"), lit(encoding.numbers[name].max_value)
            )
            for name in names
            if name in NUMERIC_FEATURES
        }
        return counts_df.select("row_count", explode_labels(filled, "feature", "value"))

    values_df = unpivot_numeric(features.per_store, STORE_FEATURES)
    values_df = values_df.union(
        unpivot_numeric(features.per_day, DAY_FEATURES)
    ).dropna()
    values_df = values_df.groupBy("feature", "value").agg(
        F.sum("row_count").alias("rows")
    )
    by_feature = Window.partitionBy("feature")
    by_value = by_feature.orderBy("value")
    quantile = (F.sum("rows").over(by_value) - col("rows") / 2) / F.sum("rows").over(
        by_feature
    )
    is_low_cardinality = F.count("*").over(by_feature) <= MAX_BINS
    bin_id = when(is_low_cardinality, row_number().over(by_value)).otherwise(
        floor(MAX_BINS * quantile)
    )
    midpoint = (col("value") + lead("value").over(by_value)) / 2
    edge = when(col("bin") != lead("bin").over(by_value), midpoint).alias("edge")
    edges = (
        values_df.withColumn("bin", bin_id).select("feature", edge).dropna().collect()
    )
    return {
        name: sorted(value for feature, value in edges if feature == name)
        for name in NUMERIC_FEATURES
    }


def _bin_counts(
    encoding: FeatureEncoding, thresholds: Mapping[str, list[float]]
) -> dict[str, int]:
    return {
        name: len(edges) + 1 for name, edges in thresholds.items()
    } | encoding.levels.counts


def _assign_bit_fields(side: str, sizes: Mapping[str, int]) -> BitFields:
    fields, column_index, shift = {}, 0, 0
    for name in _SIDES[side]:
        bit_width = (sizes[name] - 1).bit_length()
        if shift + bit_width > 63:
            column_index, shift = column_index + 1, 0
        fields[name] = f"{side}_{column_index}", shift, bit_width
        shift += bit_width
    return fields


def _unpack_bin_groups(
    rows: Mapping[str, np.ndarray], fields: BitFields
) -> tuple[np.ndarray, dict]:
    """Group rows with identical bins. Return each row's group ID and each group's feature bins."""

    def factorize(values: np.ndarray) -> np.ndarray:
        return pa.array(values).dictionary_encode().indices.to_numpy()

    groups, *other_codes = (
        factorize(rows[name]) for name in {field[0] for field in fields.values()}
    )
    for codes in other_codes:
        groups = factorize(groups.astype(np.int64) << 32 | codes)
    representative_rows = np.empty(groups.max() + 1, np.intp)
    representative_rows[groups] = np.arange(len(groups))
    bins = {
        name: rows[column][representative_rows] >> shift & (2**bit_width - 1)
        for name, (column, shift, bit_width) in fields.items()
    }
    return _downcast_ints(groups), bins


def _downcast_ints(numbers: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that fits, which also sorts fastest."""
    return numbers.astype(np.min_scalar_type(numbers.max()))


def _serialize_blocks(blocks_by_slot: Mapping[int, object]) -> pa.RecordBatch:
    payloads = [
        pickle.dumps(arrays, pickle.HIGHEST_PROTOCOL)
        for arrays in blocks_by_slot.values()
    ]
    return pa.record_batch(
        {
            "slot": pa.array(list(blocks_by_slot), pa.int32()),
            "size": [len(payload) for payload in payloads],
            "block": [
                pa.compress(payload, "zstd", asbytes=True) for payload in payloads
            ],
        }
    )


def _deserialize_blocks(packed: pa.RecordBatch | pa.Table) -> Iterator:
    for size, block in zip(packed["size"], packed["block"]):
        yield pickle.loads(pa.decompress(block.as_buffer(), size.as_py(), "zstd"))


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partition a task's rows by ``slot`` and serialize them as compressed block fragments.

    A larger history produces more and smaller fragments. Each fragment therefore holds only raw
    column bytes, keyed by name and dtype, which are much cheaper to serialize and concatenate than
    arrays.
    """

    def build_fragments(rows: pa.Table) -> pa.RecordBatch:
        columns = {name: rows[name].to_numpy() for name in rows.column_names}
        slots = columns.pop("slot")
        order = np.argsort(_downcast_ints(slots), kind="stable")
        ends = np.bincount(slots).cumsum()
        sorted_columns = {
            (name, array.dtype.str): array.take(order)
            for name, array in columns.items()
        }
        return _serialize_blocks(
            {
                slot: {
                    column: array[start:end].tobytes()
                    for column, array in sorted_columns.items()
                }
                for slot, (start, end) in enumerate(pairwise([0, *ends.tolist()]))
                if start < end
            }
        )

    buffered, row_count = [], 0
    for batch in batches:
        buffered.append(batch)
        if (row_count := row_count + len(batch)) >= _ROWS_PER_PACK:
            yield build_fragments(pa.Table.from_batches(buffered))
            buffered, row_count = [], 0
    if row_count:
        yield build_fragments(pa.Table.from_batches(buffered))


def _merge_slot_blocks(
    fields_by_side: Mapping[str, BitFields], packed: pa.Table
) -> pa.Table:
    """Merge a slot's fragments into one block, giving duplicate rows distinct row hashes."""
    fragments = list(_deserialize_blocks(packed))
    rows = {
        name: np.frombuffer(
            bytearray().join(fragment.pop((name, dtype)) for fragment in fragments),
            dtype,
        )
        for name, dtype in list(fragments[0])
    }
    row_hashes = rows["ticket"]
    order = np.argsort(row_hashes)
    sorted_hashes = row_hashes[order]
    duplicates = np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1]) + 1
    row_hashes[order[duplicates]] += duplicates - np.searchsorted(
        sorted_hashes, sorted_hashes[duplicates]
    )
    block = (
        row_hashes,
        rows[LABEL],
        [_unpack_bin_groups(rows, fields) for fields in fields_by_side.values()],
    )
    return pa.table(_serialize_blocks({packed["slot"][0].as_py(): block}))


def _unpack_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, list]]:
    """Yield each block's row hashes, sales, and ``(groups, bins)`` for the store and day sides."""
    for row_hashes, sales, sides in (
        block for batch in batches for block in _deserialize_blocks(batch)
    ):
        sides = [(groups.astype(np.intp), bins) for groups, bins in sides]
        yield row_hashes, sales.astype(np.float64), sides


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned counters with SplitMix64 (Steele et al., 2014)."""
    values = (values + 1) * 0x9E3779B97F4A7C15
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def bootstrap_weights(row_hashes: np.ndarray, seed: int, trees: range) -> np.ndarray:
    """Return each row's Poisson(1) count in each tree's bootstrap sample, indexed by tree, row."""
    # Each 64-bit hash provides the 16-bit draws for four trees.
    hash_indices = np.arange(trees[0] // 4, trees[-1] // 4 + 1, dtype=np.uint64)
    salts = _splitmix64(_splitmix64(np.array([seed % 2**64], np.uint64)) + hash_indices)
    draws = _splitmix64(
        _splitmix64(row_hashes.astype(np.uint64))[:, np.newaxis] ^ salts
    )
    return _COUNTS.take(draws.view(np.uint16), mode="wrap").T[trees[0] % 4 :][
        : len(trees)
    ]


def _block_bootstrap_weights(
    row_hashes: np.ndarray, seed: int, trees: range, order: str
) -> np.ndarray:
    """Compute ``bootstrap_weights`` in chunks, returning an array with memory layout ``order``."""
    weights = np.empty((len(trees), len(row_hashes)), np.uint8, order)
    for start in range(0, len(row_hashes), _ROWS_AT_ONCE):
        chunk = slice(start, start + _ROWS_AT_ONCE)
        weights[:, chunk] = bootstrap_weights(row_hashes[chunk], seed, trees)
    return weights


def _split_equivalence_classes(
    bins: Mapping[str, np.ndarray], splits: Iterable[tuple[str, int]]
) -> np.ndarray:
    """Return a class ID for each of a side's groups, shared by groups that no split separates."""
    split_bins = {
        name: [split_bin for feature, split_bin in splits if feature == name]
        for name in bins
    }
    class_ids = np.zeros(max(map(len, bins.values())), np.intp)
    for name, feature_bins in bins.items():
        if not split_bins[name]:
            continue
        if name in CATEGORICAL_FEATURES:
            buckets = np.where(
                np.isin(feature_bins, split_bins[name]), feature_bins + 1, 0
            )
        else:
            buckets = np.searchsorted(sorted(split_bins[name]), feature_bins)
        class_ids = np.unique_inverse(
            class_ids * (buckets.max() + 1) + buckets
        ).inverse_indices
    return class_ids


def _assign_leaves(paths: list[Path], sides: list[tuple]) -> np.ndarray | int:
    """Return the index of each row's leaf, the only one reachable by both its store and its day.

    Reachable leaves are intersected as bitmasks, 64 leaves at a time.
    """
    leaf = 0
    for start in range(0, len(paths) if len(paths) > 1 else 0, 64):
        chunk_paths = paths[start : start + 64]
        side_masks = []
        dtype = np.min_scalar_type(2 ** len(chunk_paths) - 1)
        for groups, bins in sides:
            group_masks = np.zeros(max(map(len, bins.values())), dtype)
            for bit_index, path in enumerate(chunk_paths):
                is_reachable = np.ones(len(group_masks), bool)
                for name, split_bin, is_left in path:
                    if name in bins:
                        goes_left = (
                            np.not_equal
                            if name in CATEGORICAL_FEATURES
                            else np.less_equal
                        )
                        is_reachable &= goes_left(bins[name], split_bin) == is_left
                group_masks |= is_reachable.astype(dtype) << bit_index
            side_masks.append(group_masks.take(groups))
        leaf_mask = side_masks[0] & side_masks[1]
        bit_index = np.bitwise_count(leaf_mask - 1).astype(np.intp)
        leaf = np.where(leaf_mask != 0, bit_index + start, leaf) if start else bit_index
    return leaf


def _weighted_cell_sums(
    cells: np.ndarray, terms: np.ndarray, weights: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in chunks, a representative row per cell and weighted sums by tree, term and cell.

    ``terms`` and ``weights`` have one row per input row. A cell may be split into several parts.
    """
    order = np.argsort(_downcast_ints(cells), kind="stable")
    offsets = np.union1d(
        np.bincount(cells).cumsum(), np.arange(0, len(cells), _ROWS_AT_ONCE)
    )
    terms = terms.take(order, axis=0)
    for chunk_start in range(0, len(offsets) - 1, _CELLS_AT_ONCE):
        bounds = offsets[chunk_start : chunk_start + _CELLS_AT_ONCE + 1].tolist()
        sums = np.empty((len(bounds) - 1, terms.shape[1], weights.shape[1]))
        for cell_sums, start, end in zip(sums, bounds, bounds[1:]):
            np.dot(
                terms[start:end].T,
                weights.take(order[start:end], axis=0),
                out=cell_sums,
            )
        yield order[bounds[:-1]], sums.T


def _accumulate_histogram(
    total: np.ndarray,
    bin_indices: np.ndarray,
    groups: np.ndarray,
    leaf: np.ndarray | int,
    terms: list,
) -> None:
    """Add ``terms`` in place to a tree's histogram ``total``, indexed by term, leaf and bin.

    Terms are summed by group and leaf, then added at each of the group's ``bin_indices``.
    """
    _, num_leaves, num_bins = total.shape
    keys = groups * num_leaves
    keys += leaf
    subtotals = [np.bincount(keys, term) for term in terms]
    nonempty_keys = np.flatnonzero(subtotals[0] > 0)
    group_ids, leaf_ids = np.divmod(nonempty_keys, num_leaves)
    flat_indices = (bin_indices[group_ids] + num_bins * leaf_ids[:, np.newaxis]).ravel()
    for histogram, subtotal in zip(total, subtotals):
        increments = subtotal[nonempty_keys].repeat(bin_indices.shape[1])
        histogram += np.bincount(flat_indices, increments, histogram.size).reshape(
            histogram.shape
        )


def _compute_histograms(
    leaves: Mapping[int, list[Path]],
    sizes: Mapping[str, int],
    seed: int,
    with_squares: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a task's partial histogram per tree: count, sum and sum of squares by leaf and bin.

    Split selection does not need the squares, so they are computed only if ``with_squares`` is set.

    At shallow depths, the few splits produce few equivalence classes. Rows are then grouped into
    cells by (store, day class) and by (day, store class), and one matrix product aggregates a cell
    for all trees. At greater depths cells would outnumber rows, so rows are aggregated per tree.
    """
    offsets = dict(zip(sizes, np.cumsum([0, *sizes.values()])))
    num_bins = sum(sizes.values())
    histograms = {
        tree: np.zeros((3, len(paths), num_bins)) for tree, paths in leaves.items()
    }
    trees = range(min(leaves), max(leaves) + 1)
    powers = range(3 if with_squares else 2)
    splits = {step[:2] for paths in leaves.values() for path in paths for step in path}
    for row_hashes, sales, sides in _unpack_blocks(batches):
        bin_indices = [
            np.stack([bins[name] + offsets[name] for name in bins], axis=1)
            for _, bins in sides
        ]
        groups, classes = [ids for ids, _ in sides], [
            _split_equivalence_classes(bins, splits) for _, bins in sides
        ]
        num_classes, terms = [ids.max() + 1 for ids in classes], [
            sales**power for power in powers
        ]
        if len(classes[0]) * num_classes[1] + len(classes[1]) * num_classes[0] > len(
            sales
        ):
            for tree, weight in zip(
                trees, _block_bootstrap_weights(row_hashes, seed, trees, "C")
            ):
                leaf, weight = _assign_leaves(leaves[tree], sides), weight.astype(
                    np.float64
                )
                weighted_terms = [weight, *(weight * term for term in terms[1:])]
                for side in (0, 1):
                    _accumulate_histogram(
                        histograms[tree],
                        bin_indices[side],
                        groups[side],
                        leaf,
                        weighted_terms,
                    )
            continue
        terms, weights = (
            np.stack(terms, axis=1),
            _block_bootstrap_weights(row_hashes, seed, trees, "F").T,
        )
        for side, other_side in ((0, 1), (1, 0)):
            cells = groups[side] * num_classes[other_side] + classes[other_side].take(
                groups[other_side]
            )
            for representative_rows, sums in _weighted_cell_sums(cells, terms, weights):
                cell_sides = [(ids[representative_rows], bins) for ids, bins in sides]
                for tree, weighted_terms in zip(trees, sums):
                    leaf = _assign_leaves(leaves[tree], cell_sides)
                    _accumulate_histogram(
                        histograms[tree],
                        bin_indices[side],
                        cell_sides[side][0],
                        leaf,
                        weighted_terms,
                    )
    for tree, histogram in histograms.items():
        yield pa.record_batch({"tree": [tree], "sums": [histogram.tobytes()]})


def _find_best_splits(sizes: Mapping[str, int], parts: pa.Table) -> pa.Table:
    """Merge a tree's partial histograms and return each leaf's sums and highest-gain split."""
    sums = sum(np.frombuffer(part.as_py()) for part in parts["sums"])
    sums = sums.reshape(3, -1, sum(sizes.values()))
    by_feature = dict(
        zip(sizes, np.split(sums, np.cumsum(list(sizes.values())), axis=2))
    )
    total = by_feature["store_id"].sum(axis=2, keepdims=True)
    left_by_feature = [
        total - histogram if name in CATEGORICAL_FEATURES else histogram.cumsum(axis=2)
        for name, histogram in by_feature.items()
    ]
    left = np.concatenate(left_by_feature, axis=2)
    right = total - left
    mean_diff = left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(right[0], 1)
    gains = left[0] * right[0] * mean_diff**2
    splits = [
        (name, split_bin) for name, size in sizes.items() for split_bin in range(size)
    ]
    best_indices = gains.argmax(axis=1)
    leaf_ids = np.arange(len(gains))
    names, bins = zip(*(splits[index] for index in best_indices))
    return pa.table(
        {
            "tree": np.full(len(leaf_ids), parts["tree"][0].as_py()),
            "leaf": leaf_ids,
            "feature": pa.array(
                names, pa.string(), mask=gains[leaf_ids, best_indices] <= 0
            ),
            "bin": pa.array(bins),
            "total": total[:, :, 0].T.tolist(),
            "left": left[:, leaf_ids, best_indices].T.tolist(),
        }
    )


def _day_hash(columns: Sequence[str]) -> Column:
    """Hash the columns together with a bitmask of which ones are null."""
    null_mask = sum(
        isnull(name).cast("int") * 2**index for index, name in enumerate(columns)
    )
    return xxhash64(*columns, null_mask)


def _join_days(rows: DataFrame, days: DataFrame) -> DataFrame:
    """Join ``rows`` to ``days``, whose ``DAY_KEY`` columns are prefixed with an underscore.

    A single hashed join key is much faster than six nullable columns. ``days`` covers every day in
    ``rows``, so the hash is exact unless two days collide, in which case the full key is used.
    """
    lookup_hash = _day_hash([f"_{key}" for key in DAY_KEY])
    join_condition = [_day_hash(DAY_KEY) == lookup_hash]
    if not days.groupBy(lookup_hash).count().where("count > 1").isEmpty():
        join_condition = [col(key).eqNullSafe(col(f"_{key}")) for key in DAY_KEY]
    if measure_size_bytes(days) <= MAX_BROADCAST_BYTES:
        days = broadcast(days)
    return rows.join(days, join_condition)


def build_training_blocks(
    training_set: LazyTrainingSet,
    encoding: FeatureEncoding,
    thresholds: Mapping[str, list[float]],
) -> DataFrame:
    """Partition the training rows into compressed blocks that each cover a few stores.

    Features are binned once per store or day and bit-packed for the shuffle. Each ``slot`` becomes
    one block. To handle skew, a hot store is salted across several slots by row hash (``ticket``).
    """
    spark = training_set.days.sparkSession
    row_count = encoding.numbers[LABEL].value_count
    fields_by_side = {
        side: _assign_bit_fields(side, _bin_counts(encoding, thresholds))
        for side in _SIDES
    }
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = num_cores * math.ceil(row_count / (num_cores * _ROWS_PER_TASK))
    num_slots = num_tasks * math.ceil(row_count / (num_tasks * _ROWS_PER_BLOCK))

    def bin_feature(name: str) -> Column:
        if name in CATEGORICAL_FEATURES:
            return col(f"{name}_level")
        # Nulls are imputed with the maximum, so they go in the last bin.
        edges = ", ".join(f"double('{edge}')" for edge in thresholds[name])
        return F.expr(
            f"size(filter(array({edges}), edge -> {name} IS NULL OR edge < {name}))"
        )

    def build_bin_lookup(
        counts_df: DataFrame, side: str, *extra_cols: Column
    ) -> DataFrame:
        columns = {}
        for name, (column, shift, _) in fields_by_side[side].items():
            columns[column] = shiftleft(
                bin_feature(name).cast("long"), shift
            ) + columns.get(column, 0)
        indexed_df = encoding.levels.attach(counts_df, _SIDES[side])
        return checkpoint(
            indexed_df.select(
                *extra_cols, *(expr.alias(n) for n, expr in columns.items())
            )
        )

    num_salts = ceil(col("row_count") * (8 * num_slots / row_count)).alias("parts")
    day_bins_str = concat_ws(
        ",", *(bin_feature(name).cast("string") for name in DAY_FEATURES)
    )
    day_cols = day_bins_str.alias("day_bins"), *(
        col(key).alias(f"_{key}") for key in DAY_KEY
    )
    stores_df, days_df = run_concurrently(
        spark,
        partial(
            build_bin_lookup,
            training_set.features.per_store,
            "store_bins",
            col("store_id"),
            num_salts,
        ),
        partial(build_bin_lookup, training_set.features.per_day, "day_bins", *day_cols),
    )
    binned_df = _join_days(
        join_stores(training_set.with_tickets(), stores_df, is_long=True), days_df
    )
    # Spark's hash skips nulls, so rows with different features can collide without the day bins.
    binned_df = binned_df.withColumn("ticket", xxhash64("ticket", "day_bins"))
    slot = pmod(F.hash("store_id") + pmod("ticket", "parts"), lit(num_slots)).cast(
        "int"
    )
    bin_cols = sorted(
        {
            column
            for fields in fields_by_side.values()
            for column, _, _ in fields.values()
        }
    )
    fragments_df = binned_df.select(
        "ticket", LABEL, slot.alias("slot"), *bin_cols
    ).mapInArrow(_pack, _PACKED)
    by_slot = fragments_df.repartitionById(num_tasks, "slot").groupBy("slot")
    # With a byte limit, Spark measures the Arrow batch after every row, which dominates the cost
    # here. These rows have only a few numeric columns, so the record limit bounds the batch size.
    with session_setting(spark, _ARROW_BATCH_BYTES, str(2**31 - 1)):
        return settle(
            by_slot.applyInArrow(
                lambda table: _merge_slot_blocks(fields_by_side, table), _PACKED
            )
        )


def grow(
    blocks: DataFrame,
    encoding: FeatureEncoding,
    thresholds: Mapping[str, list[float]],
    trees: int,
    max_depth: int,
    seed: int,
) -> list[TreeNode]:
    """Train a forest on the output of ``build_training_blocks`` and return the root nodes.

    The result is independent of the input file layout and the number of cores.
    """
    sizes = _bin_counts(encoding, thresholds)
    roots = [TreeNode() for _ in range(trees)]

    def collect_best_splits(
        leaves: Mapping[int, list[TreeNode]], with_squares: bool
    ) -> list[tuple]:
        paths = {tree: [leaf.path for leaf in nodes] for tree, nodes in leaves.items()}
        histogram_fn = partial(_compute_histograms, paths, sizes, seed, with_squares)
        by_tree = blocks.mapInArrow(histogram_fn, "tree long, sums binary").groupBy(
            "tree"
        )
        return by_tree.applyInArrow(
            lambda table: _find_best_splits(sizes, table), _SPLITS
        ).collect()

    for depth in range(max(max_depth, 1)):
        leaves = {tree: root.leaves() for tree, root in enumerate(roots)}
        bytes_per_tree = 3 * 8 * sum(sizes.values()) * max(map(len, leaves.values()))
        group_size = max(_HISTOGRAM_BYTES // bytes_per_tree, 1)
        for start in range(0, trees, group_size):
            group = {
                tree: leaves[tree] for tree in range(trees)[start : start + group_size]
            }
            for tree, leaf, feature, split_bin, total, left in collect_best_splits(
                group, depth + 1 >= max_depth
            ):
                node = leaves[tree][leaf]
                node.sums = tuple(total)
                if feature is not None and max_depth:
                    node.feature, node.bin = feature, split_bin
                    node.children = tuple(
                        TreeNode(
                            (*node.path, (feature, split_bin, is_left)), tuple(sums)
                        )
                        for is_left, sums in (
                            (True, left),
                            (False, np.subtract(total, left)),
                        )
                    )
    for root in roots:
        root.add_up()
    return roots


def fit_error(blocks: DataFrame, roots: Iterable[TreeNode], sales: Moments) -> float:
    """Return the forest's RMSE on ``blocks``, clipping predictions to the range of ``sales``."""
    trees = [
        (
            [leaf.path for leaf in leaves],
            np.array([n.sums[1] / max(n.sums[0], 1) for n in leaves]),
        )
        for leaves in map(TreeNode.leaves, roots)
    ]
    bounds = sales.min_value, sales.max_value

    def sum_squared_errors(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, actual, sides in _unpack_blocks(batches):
            prediction_sum = sum(
                means.take(_assign_leaves(paths, sides)) for paths, means in trees
            )
            errors = actual - np.clip(prediction_sum / len(trees), *bounds)
            yield pa.record_batch({"squares": [np.square(errors).sum()]})

    sse = (
        blocks.mapInArrow(sum_squared_errors, "squares double")
        .agg(F.sum("squares"))
        .first()[0]
    )
    return math.sqrt(sse / sales.value_count)
