"""Near-duplicate document detection using SuperMinHash, LSH banding, verification and union-find.

Documents that share an LSH bucket are candidates, but candidate pairs are never materialized.
Related candidates are grouped into *pools*, pools are partitioned into *blocks* of bounded size,
and each task processes a *tile* of one or two blocks. It compares full shingle sets, skips pairs
that are already connected, and returns at most one link per document.

The first pass compares within blocks and connects a group of near duplicates in time linear in its
size. The second pass covers all candidate pairs that are still unconnected and uncompared, so none
is missed. Before it, an exact overlap bound prunes documents that share a passage but have too much
unique text. Only a document that narrowly misses a large group is compared with all of its blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from storecast.llm import arrays, superminhash
from storecast.llm.components import connected_components
from storecast.llm.frames import (
    materialize_lookup_with_count,
    select_texts_with_id,
    materialize_lookup,
    settle,
)

# Fan-out of a pool's block tree. One in (2 * fan-out) documents is replicated to its parent block.
_BLOCKS_PER_PARENT = 8
_LINKS = "node bigint, root bigint"


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Settings for linking documents whose shingle Jaccard similarity is at least ``threshold``.

    ``max_miss`` is the LSH false-negative probability for a pair exactly at the threshold; it drops
    quickly above it. Blocks are capped at roughly ``block_documents`` documents or ``block_bytes``
    of text.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    max_miss: float = 1e-5
    block_documents: int = 128
    block_bytes: int = 2 * 1024**2

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be above 0 and up to 1"
            )

    def is_enough[T: (np.ndarray, Column)](self, overlap: T, size_sum: T) -> T:
        """Return whether two sets meet the threshold, using integer millionths so ties pass."""
        return 10**6 * overlap >= round(10**6 * self.threshold) * (size_sum - overlap)


def _compute_sketches(
    settings: NearDuplicateSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows_per_band = superminhash.choose_rows_per_band(
        settings.threshold, settings.max_miss
    )
    for batch in arrays.split_batches(batches):
        shingles, bounds = superminhash.shingle_sets(
            batch["text"], settings.shingle_words
        )
        band_keys = superminhash.band_keys(
            superminhash.signatures(shingles, bounds), rows_per_band
        )
        offsets = np.arange(len(band_keys) + 1, dtype=np.int32) * band_keys.shape[1]
        block_fraction = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            / settings.block_bytes
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(bounds),
                "digest_1": arrays.group_sums(shingles, bounds).view(np.int64),
                "digest_2": arrays.group_sums(arrays.mix64(shingles), bounds).view(
                    np.int64
                ),
                "load": np.clip(block_fraction, 1 / settings.block_documents, 0.5),
                "buckets": pa.ListArray.from_arrays(offsets, band_keys.ravel()),
            }
        )


def _link_tile(settings: NearDuplicateSettings, tile: pa.Table) -> pa.Table:
    """Merge the components of similar documents in a tile and return each changed root."""
    texts = tile["text"].combine_chunks()
    shingles, bounds = superminhash.shingle_sets(texts, settings.shingle_words)
    _, shingles, doc_freq = np.unique(shingles, return_inverse=True, return_counts=True)
    sizes = np.diff(bounds)
    in_current = np.zeros(len(doc_freq), dtype=np.int64)
    shared_counts = arrays.group_sums((doc_freq[shingles] > 1).astype(np.int64), bounds)
    nodes = tile["component"].to_numpy()
    roots = nodes.copy()
    for i, size in enumerate(sizes):
        max_overlap = np.minimum(shared_counts[:i], shared_counts[i])
        could_link = settings.is_enough(max_overlap, size + sizes[:i])
        candidates = np.flatnonzero(could_link & (roots[:i] != roots[i]))
        # Check the last candidate first: among near duplicates, one link lets us skip the rest.
        in_current[shingles[bounds[i] : bounds[i + 1]]] = 1
        for subset in (candidates[-1:], candidates[:-1]):
            subset = subset[roots[subset] != roots[i]]
            if len(subset):
                subset_shingles = shingles[
                    arrays.concat_ranges(bounds[subset], sizes[subset])
                ]
                overlap = arrays.group_sums(
                    in_current[subset_shingles], arrays.bounds_of(sizes[subset])
                )
                linked = subset[settings.is_enough(overlap, size + sizes[subset])]
                merged_roots = np.append(roots[linked], roots[i])
                roots[np.isin(roots, merged_roots)] = merged_roots.min()
        in_current[shingles[bounds[i] : bounds[i + 1]]] = 0
    changed_nodes, first_indices = np.unique(nodes[roots != nodes], return_index=True)
    return pa.table(
        {"node": changed_nodes, "root": roots[roots != nodes][first_indices]}
    )


def _find_tile_links(
    tiled_docs: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    tiles = tiled_docs.select("tile", "component", "text").groupBy("tile")
    return tiles.applyInArrow(lambda tile: _link_tile(settings, tile), _LINKS)


def _find_grouped_tile_links(
    tiled_docs: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Like ``_find_tile_links``, for tiles with one ``party`` array of documents per block."""

    def flatten_and_link(tile: pa.Table) -> pa.Table:
        return _link_tile(
            settings, pa.Table.from_struct_array(pc.list_flatten(tile["party"]))
        )

    return tiled_docs.groupBy("tile").applyInArrow(flatten_and_link, _LINKS)


def _assign_blocks(pooled_docs: DataFrame) -> DataFrame:
    """Add each pool's block count (``blocks``) and hash-partition its documents into ``block``."""
    block_counts = pooled_docs.groupBy("pool").agg(ceil(F.sum("load")).alias("blocks"))
    large_pools = materialize_lookup(block_counts.where(col("blocks") > 1))
    with_counts = pooled_docs.join(large_pools, "pool", "left").fillna({"blocks": 1})
    return with_counts.withColumn("block", pmod(xxhash64("doc_id", "pool"), "blocks"))


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return (bucket, doc_id, size, anchor) rows for buckets with more than one document.

    The ``anchor`` is the minimum ``doc_id`` hash in the bucket.
    """
    entries = sketches.select("doc_id", explode("buckets").alias("bucket"))
    anchor = F.min(xxhash64("doc_id")).alias("anchor")
    buckets = entries.groupBy("bucket").agg(count("*").alias("size"), anchor)
    return settle(entries.join(materialize_lookup(buckets.where("size > 1")), "bucket"))


def _assign_pools(members: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Set each candidate's ``pool`` to its minimum bucket anchor, which its near duplicates share.

    If most of its buckets are small, the large ones come from a common passage and are ignored.
    """
    small_anchor = when(col("size") <= settings.block_documents, col("anchor"))
    pool = when(2 * count(small_anchor) > count("*"), F.min(small_anchor)).otherwise(
        F.min("anchor")
    )
    return members.groupBy("doc_id").agg(pool.alias("pool"))


def _assign_first_pass_tiles(candidates: DataFrame) -> DataFrame:
    block = col("block")
    is_replicated = (block > 0) & (
        pmod(F.hash("doc_id"), lit(2 * _BLOCKS_PER_PARENT)) == 0
    )
    parent = floor((block - 1) / _BLOCKS_PER_PARENT)
    blocks = explode(when(is_replicated, array(block, parent)).otherwise(array(block)))
    return candidates.withColumn("block", blocks).withColumns(
        {"tile": xxhash64("pool", "block"), "component": col("doc_id")}
    )


def _find_unresolved_buckets(members: DataFrame, labelled_docs: DataFrame) -> DataFrame:
    """Return the buckets that span both multiple components and multiple first-pass blocks.

    Each row has the bucket's minimum shingle set size (``smallest``) and minimum ``pool``.
    Documents are reassigned to that pool, which packs the unmatched documents around a large group
    into a few full blocks.
    """

    def has_multiple_values(column: Column) -> Column:
        return F.min(column) != F.max(column)

    is_unresolved = has_multiple_values(col("component")) & has_multiple_values(
        xxhash64("pool", "block")
    )
    buckets = members.join(labelled_docs, "doc_id").groupBy("bucket")
    min_size = when(is_unresolved, F.min("n_shingles")).alias("smallest")
    return buckets.agg(min_size, F.min("pool").alias("pool")).dropna()


def _compute_component_shingles(
    settings: NearDuplicateSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        shingles, bounds = arrays.Words.of(batch["text"]).shingles(
            settings.shingle_words
        )
        components = np.repeat(batch["component"].to_numpy(), np.diff(bounds))
        table = pa.table({"shingle": shingles.view(np.int64), "component": components})
        yield from table.group_by(table.column_names, use_threads=False).aggregate(
            []
        ).to_batches()


def _filter_by_shingle_overlap(
    involved: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Keep documents whose component shares enough shingles with all others combined to link."""
    shingles = involved.select("component", "text")
    shingles = shingles.mapInArrow(
        partial(_compute_component_shingles, settings), "shingle long, component long"
    )
    shingles = shingles.distinct()
    sole_owners = shingles.groupBy("shingle").agg(
        when(count("*") == 1, F.max("component")).alias("of")
    )
    counts = shingles.select("component", lit(1).alias("count"))
    counts = counts.union(sole_owners.dropna().select("of", lit(-1)))
    shared_counts = materialize_lookup(
        counts.groupBy("component").agg(F.sum("count").alias("shareable"))
    )
    max_overlap = least("shareable", "largest")
    size_sum = greatest("n_shingles", max_overlap) + greatest("smallest", max_overlap)
    can_link = settings.is_enough(max_overlap, size_sum)
    return involved.join(shared_counts, "component").where(can_link)


def _route_to_pools(block_assignments: DataFrame) -> DataFrame:
    """For each bucket, return the pools that each (component, block) must be compared with.

    Routing at this grain gives a large near-duplicate group one row per block, not per document.
    """
    component = col("component")
    groups = settle(
        block_assignments.select(
            "bucket", "pool", "blocks", "block", "component"
        ).distinct()
    )
    target_pools = groups.groupBy("bucket", col("pool").alias("other_pool")).agg(
        F.max("blocks").alias("other_blocks"),
        when(F.min(component) == F.max(component), F.min(component)).alias("only"),
    )
    routes = groups.join(materialize_lookup(target_pools), "bucket")
    return routes.where(~col("only").eqNullSafe(component)).drop("blocks", "only")


def _second_tiles(members: DataFrame, involved: DataFrame) -> DataFrame:
    """Build second-pass tiles covering every cross-component ``involved`` pair in a bucket.

    A large component gets a dedicated pool, whose blocks need no comparison with each other. A tile
    has one row per block, with the texts to compare against the other block in ``party``.
    """
    texts = settle(involved.select("doc_id", "component", "pool", "load", "text"))
    # A document's load is already summed over all of its texts.
    involved = texts.drop("text").distinct()
    component_loads = involved.groupBy("component").agg(F.sum("load").alias("total"))
    dedicated_pool = xxhash64("component", lit("component")).alias("own_pool")
    large_components = materialize_lookup(
        component_loads.where(col("total") > 0.5).select("component", dedicated_pool)
    )
    pooled_docs = involved.join(large_components, "component", "left")
    pooled_docs = pooled_docs.withColumn("pool", coalesce("own_pool", "pool")).drop(
        "own_pool"
    )
    block_assignments = settle(_assign_blocks(pooled_docs))

    routes = _route_to_pools(
        members.select("bucket", "doc_id").join(block_assignments, "doc_id")
    )
    routes = routes.groupBy("pool", "block", "other_pool", "other_blocks").agg(
        collect_set("component").alias("visitors")
    )
    blocks = (
        texts.select("doc_id", "text")
        .join(block_assignments, "doc_id")
        .groupBy("pool", "block")
    )
    blocks = blocks.agg(collect_list(struct("component", "text")).alias("texts"))
    routed_texts = F.filter(
        "texts", lambda doc: array_contains("visitors", doc["component"])
    )
    routed_blocks = routes.join(blocks, ["pool", "block"]).withColumn(
        "party", routed_texts
    )
    other_block = explode(sequence(lit(0), col("other_blocks") - 1))
    block_key = xxhash64("pool", "block")
    other_key = xxhash64("other_pool", "other_block")
    tile = xxhash64(least(block_key, other_key), greatest(block_key, other_key)).alias(
        "tile"
    )
    return routed_blocks.withColumn("other_block", other_block).select(tile, "party")


def _find_verified_links(
    texts: DataFrame, sketches: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return verified links that give the same components as linking all similar candidates."""
    members = _find_candidate_buckets(sketches)
    # A document can have several texts, with set sizes ranging from `n_shingles` to `largest`.
    sizes = sketches.groupBy("doc_id").agg(
        F.min("n_shingles").alias("n_shingles"),
        F.max("n_shingles").alias("largest"),
        F.sum("load").alias("load"),
    )
    pooled_docs = settle(_assign_pools(members, settings).join(sizes, "doc_id"))
    candidates = settle(
        _assign_blocks(pooled_docs).drop("blocks").join(texts, "doc_id").distinct()
    )
    first_pass_links = connected_components(
        _find_tile_links(_assign_first_pass_tiles(candidates), settings)
    )

    labelled_docs = candidates.drop("text").distinct()
    labelled_docs = labelled_docs.join(
        first_pass_links.toDF("doc_id", "component"), "doc_id", "left"
    )
    labelled_docs = settle(
        labelled_docs.withColumn("component", coalesce("component", "doc_id"))
    )
    unresolved_buckets, n_unresolved = materialize_lookup_with_count(
        _find_unresolved_buckets(members, labelled_docs)
    )
    if not n_unresolved:
        return first_pass_links
    members = members.join(unresolved_buckets, "bucket")
    involved = (
        members.groupBy("doc_id")
        .min("smallest", "pool")
        .toDF("doc_id", "smallest", "pool")
    )
    involved = involved.join(labelled_docs.drop("pool"), "doc_id")
    involved = settle(involved.join(candidates.select("doc_id", "text"), "doc_id"))
    tiled_docs = _second_tiles(members, _filter_by_shingle_overlap(involved, settings))
    return first_pass_links.union(
        settle(_find_grouped_tile_links(tiled_docs, settings))
    )


def find_duplicate_groups(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the group's minimum id) and ``kept`` per ``doc_id``.

    Text is tokenized on ASCII whitespace with A-Z lowercased, and shingles are compared by their
    64-bit hashes. A text shorter than one shingle yields a single shingle. A null, empty or blank
    text yields none and is never linked. Documents with identical shingle sets are linked by digest
    and only one of them goes through banding, so a large group of copies needs no comparisons.

    Rows with a null id are excluded. Rows that share an id count as one document, with the links of
    all its texts and the size of its largest shingle set. Only ``doc_id`` and ``text`` are read.
    """
    texts = select_texts_with_id(docs)
    digest_cols = ["digest_1", "digest_2", "n_shingles"]
    schema = "doc_id long, n_shingles long, digest_1 long, digest_2 long, load double, "
    sketches = settle(
        texts.mapInArrow(
            partial(_compute_sketches, settings), schema + "buckets array<long>"
        )
    )
    non_empty = sketches.where(col("n_shingles") > 0)
    distinct_sketches = non_empty.groupBy(*digest_cols).agg(
        F.min("doc_id").alias("doc_id"),
        F.max("load").alias("load"),
        first("buckets").alias("buckets"),
        (count("*") > 1).alias("has_copies"),
    )
    distinct_sketches = settle(distinct_sketches)
    originals = distinct_sketches.where("has_copies").select(
        *digest_cols, col("doc_id").alias("original")
    )
    exact_links = non_empty.join(originals, digest_cols).select("doc_id", "original")

    roots = connected_components(
        _find_verified_links(texts, distinct_sketches, settings).union(exact_links)
    )
    sizes = sketches.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    return sizes.join(roots.toDF("doc_id", "root"), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: NearDuplicateSettings = NearDuplicateSettings(),
    versions: DataFrame | None = None,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with its columns unchanged.

    ``versions`` can supply additional texts for these documents, such as the text before passage
    removal, which are also used for linking. All rows with a null id are kept. Rows that share an
    id are deduplicated by keeping the greatest text, with ties broken by the greatest JSON
    serialization of the other columns.
    """
    texts = select_texts_with_id(docs)
    if versions is not None:
        texts = texts.union(select_texts_with_id(versions))
    duplicate_ids = (
        find_duplicate_groups(texts, settings).where(~col("kept")).select("doc_id")
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    retained = rows.where(col("doc_id").isNotNull()).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    tiebreaker = to_json(col("row").dropFields("text"))
    window = Window.partitionBy("doc_id").orderBy(
        col("row.text").desc(), tiebreaker.desc()
    )
    deduplicated = retained.withColumn("place", row_number().over(window)).where(
        "place = 1"
    )
    return deduplicated.select("row.*").union(docs.where(col("doc_id").isNull()))
