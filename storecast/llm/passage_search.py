"""Find the earlier sources whose passages are repeated in each suspect segment.

Identical segments are deduplicated into one *variant*. Sources are grouped into *blocks* of bounded
size, and each task processes a *tile*: a block plus some of the suspects that share min-hashes with
it. Within a tile, an interval join on compact windows generates the candidates, which are verified
in descending order of matching windows.

The search runs in rounds. The first compares each suspect with the document that is the earliest
to contain most of its min-hashes, which resolves nearly all suspects. Only the parts that can still
contain a repeat are carried forward. Each later round compares them with exponentially more blocks,
until every source that shares min-hashes with them is covered. The cost per version of a template
is therefore independent of the number of versions, unless a part of it narrowly misses being a
repeat.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from itertools import batched, chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    greatest,
    lit,
    pmod,
    struct,
    xxhash64,
)

from storecast.llm import arrays
from storecast.llm.frames import materialize_lookup, settle, get_shuffle_partitions
from storecast.llm.passage_matching import InvertedIndex, promising, similar_passages
from storecast.llm.passage_settings import PassageSettings
from storecast.llm.passage_stretches import Batches, SuspectPart

# Approximate limits on the number of variants and token bytes on each side of a tile.
_BLOCK_VARIANTS = 128
_BLOCK_BYTES = 1024**2
# Factor by which the number of blocks covered in each pool grows per round.
_WAVE_GROWTH = 8

# ``whole`` is the original variant that a suspect came from. Cut positions are relative to it.
_CUTS = "variant long, whole long, source_id long, start long, end long"
_PARTS = "whole long, first_id long, offset long, tokens binary, threshold double"


@dataclass(frozen=True)
class _Variant:
    """A source or suspect row within a tile."""

    tile: int
    variant: int
    whole: int
    first_id: int
    is_source: bool
    part: SuspectPart
    windows: np.ndarray


def _decode_part(offset: int, tokens: bytes, threshold: float) -> SuspectPart:
    return SuspectPart(offset, np.frombuffer(tokens, np.uint32), threshold)


def _with_tile_load(variants_df: DataFrame) -> DataFrame:
    """Add ``load``, the fraction of one tile side's capacity that each variant uses."""
    load = greatest(F.length("tokens") / _BLOCK_BYTES, lit(1 / _BLOCK_VARIANTS))
    return variants_df.withColumn("load", load)


def _iter_token_batches(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield small batches of variants with their concatenated tokens and per-variant bounds."""
    for batch in batches:
        token_bytes = batch["tokens"].to_pylist()
        sizes = np.array([len(tokens) // 4 for tokens in token_bytes], dtype=np.int64)
        for row_slice in arrays.slice_by_size(sizes, arrays.SLICE_BYTES // 8):
            tokens = np.frombuffer(b"".join(token_bytes[row_slice]), np.uint32)
            yield batch[row_slice], tokens.astype(np.uint64), arrays.bounds_of(
                sizes[row_slice]
            )


def _explode_min_hashes(variants_df: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return one row per variant and distinct min-hash. Recomputing is cheaper than storing."""
    passthrough_cols = ["variant", "first_id", "load"]

    def append_min_hashes(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch, tokens, bounds in _iter_token_batches(batches):
            for keys, counts in settings.signatures.keys(tokens, bounds):
                key_lists = pa.ListArray.from_arrays(
                    np.int32(arrays.bounds_of(counts)), keys
                )
                yield batch.select(passthrough_cols).append_column("keys", key_lists)

    schema = "variant long, first_id long, load double, keys array<long>"
    hashed_df = variants_df.select(*passthrough_cols, "tokens").mapInArrow(
        append_min_hashes, schema
    )
    return hashed_df.select(
        *passthrough_cols, explode(array_distinct("keys")).alias("key")
    )


class _SourceBlock:
    """Sources sorted earliest first, with inverted indexes on their min-hashes and tokens."""

    def __init__(self, sources: Iterable[_Variant], settings: PassageSettings) -> None:
        self._settings = settings
        self._sources = sorted(
            sources, key=lambda source: (source.first_id, source.variant)
        )
        self._first_ids = np.array([source.first_id for source in self._sources])

    @cached_property
    def _keys(self) -> InvertedIndex:
        return InvertedIndex(
            [np.unique(source.windows["key"]) for source in self._sources]
        )

    @cached_property
    def _tokens(self) -> InvertedIndex:
        return InvertedIndex([source.part.tokens for source in self._sources])

    def _could_cut(self, part: SuspectPart) -> np.ndarray:
        """Flag sources that pass the similarity bounds. A single source is as cheap to verify."""
        if len(self._sources) == 1:
            return np.ones(1, dtype=bool)
        # Fast path: a match often depends on a rare edit that none of the sources contains.
        is_indexed = self._tokens.has(part.tokens)
        is_seen = part.tokens % 2 == 1
        if (is_seen & ~is_indexed).any() and not part.reach(
            is_indexed, self._settings
        ).any():
            return np.zeros(len(self._sources), dtype=bool)
        return promising(
            part.tokens, self._tokens, self._settings.length, part.threshold
        )

    def _candidates(self, suspect: _Variant) -> np.ndarray:
        """Return earlier sources matching enough min-hashes on a subsequence, most matches first."""
        is_eligible = (self._first_ids < suspect.first_id) & self._could_cut(
            suspect.part
        )
        if not is_eligible.any():
            return np.empty(0, dtype=np.int64)
        window_idx, source_idx, _ = self._keys.matches(suspect.windows["key"])
        window_idx = window_idx[is_eligible[source_idx]]
        source_idx = source_idx[is_eligible[source_idx]]
        hasher = self._settings.signatures
        min_votes = self._settings.min_votes
        candidates = np.unique(
            hasher.agreeing(suspect.windows.take(window_idx), source_idx, min_votes)[
                :, 0
            ]
        )
        return candidates[
            np.argsort(-np.bincount(source_idx)[candidates], kind="stable")
        ]

    def cuts(self, suspect: _Variant) -> Iterator[tuple]:
        """Yield the suspect's cuts. After a cut, later candidates check only the remaining parts."""
        length = self._settings.length
        queue = [(suspect.part, self._candidates(suspect))]
        for part, pending in queue:
            while len(pending):
                source, pending = self._sources[pending[0]], pending[1:]
                is_cut = similar_passages(
                    part.tokens, source.part.tokens, length, part.threshold
                )
                for span in part.offset + np.column_stack(
                    arrays.find_true_runs(is_cut)
                ):
                    yield suspect.variant, suspect.whole, source.first_id, *span
                if is_cut.any() and len(pending):
                    remaining = part.left_open(is_cut, self._settings)
                    queue += [
                        (subpart, pending[self._could_cut(subpart)[pending]])
                        for subpart in remaining
                    ]
                    break


def _find_tile_cuts(tile: list[_Variant], settings: PassageSettings) -> Iterator[tuple]:
    block = _SourceBlock((variant for variant in tile if variant.is_source), settings)
    return chain.from_iterable(
        block.cuts(variant) for variant in tile if not variant.is_source
    )


def _build_cut_batches(
    settings: PassageSettings, batches: Batches
) -> Iterator[pa.RecordBatch]:
    def iter_variants() -> Iterator[_Variant]:
        for batch, *tokens_and_bounds in _iter_token_batches(batches):
            windows, bounds = settings.signatures.windows(*tokens_and_bounds)
            for row, row_windows in zip(
                batch.to_pylist(), np.split(windows, bounds[1:-1])
            ):
                part = _decode_part(*map(row.pop, SuspectPart._fields))
                yield _Variant(**row, part=part, windows=row_windows)

    tiles = (
        list(tile)
        for _, tile in groupby(iter_variants(), key=lambda variant: variant.tile)
    )
    for rows in batched(
        (row for tile in tiles for row in _find_tile_cuts(tile, settings)), 10_000
    ):
        columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
        yield pa.record_batch(
            columns, ["variant", "whole", "source_id", "start", "end"]
        )


def _with_salt(variants_df: DataFrame, group: str) -> DataFrame:
    """Add a ``salt`` column that splits each group of variants into buckets of bounded size."""
    buckets_df = variants_df.groupBy(group).agg(ceil(F.sum("load")).alias("parts"))
    joined_df = variants_df.join(
        materialize_lookup(buckets_df.where("parts > 1")), group, "left"
    ).fillna({"parts": 1})
    return joined_df.withColumn("salt", pmod("variant", "parts")).drop("parts")


def _compare_with_sources(
    pairs_df: DataFrame,
    suspects_df: DataFrame,
    sources_df: DataFrame,
    settings: PassageSettings,
) -> DataFrame:
    """Return the cuts from comparing each suspect with the sources of each paired ``block``."""
    pairs_df = _with_salt(
        settle(pairs_df.select("variant", "load", "block")), "block"
    ).drop("load")
    tile_suspects_df = pairs_df.join(suspects_df, "variant")
    tile_sources_df = (
        pairs_df.select("block", "salt").distinct().join(sources_df, "block")
    )
    tiles_df = tile_suspects_df.unionByName(tile_sources_df).withColumn(
        "tile", xxhash64("block", "salt")
    )
    # Tiles are compute-heavy for their size, so the partition count must not depend on data size.
    tiles_df = tiles_df.drop("block", "salt", "load").repartition(
        get_shuffle_partitions(tiles_df), "tile"
    )
    cuts_df = tiles_df.sortWithinPartitions("tile").mapInArrow(
        partial(_build_cut_batches, settings), _CUTS
    )
    return settle(cuts_df)


def _build_remaining_batches(
    settings: PassageSettings, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            part = _decode_part(*map(row.get, SuspectPart._fields))
            is_cut = np.zeros(len(part.tokens), dtype=bool)
            for start, end in row["spans"] or ():
                is_cut[start - part.offset : end - part.offset] = True
            for offset, tokens, threshold in part.left_open(is_cut, settings):
                rows.append(
                    (row["whole"], row["first_id"], offset, tokens.tobytes(), threshold)
                )
        if rows:
            columns = [pa.array(column) for column in zip(*rows)]
            yield pa.record_batch(columns, ["whole", "first_id", *SuspectPart._fields])


def _get_remaining_suspects(
    suspects_df: DataFrame, cuts_df: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return the parts of the suspects that can still contain a repeat, as new suspects."""
    spans_df = cuts_df.groupBy("variant").agg(
        collect_set(array("start", "end")).alias("spans")
    )
    with_spans_df = suspects_df.join(spans_df, "variant", "left")
    remaining_df = with_spans_df.mapInArrow(
        partial(_build_remaining_batches, settings), _PARTS
    )
    new_columns = {
        "variant": xxhash64("whole", *SuspectPart._fields),
        "is_source": lit(False),
    }
    return settle(_with_tile_load(remaining_df.withColumns(new_columns)))


def _pooled(
    suspects_df: DataFrame, sources_df: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return the min-hashes sources share with suspects, with each source's ``block`` and ``salt``.

    Sources are pooled by their most frequent min-hash, which co-locates related ones in few blocks.
    """
    suspect_keys_df = materialize_lookup(
        _explode_min_hashes(suspects_df, settings).select("key").distinct()
    )
    shared_keys_df = settle(
        _explode_min_hashes(sources_df, settings).join(suspect_keys_df, "key")
    )
    key_stats_df = shared_keys_df.groupBy("key").agg(
        count("*").alias("holders"), F.min("first_id").alias("pool")
    )
    pool = F.max(struct("holders", "pool"))["pool"].alias("pool")
    pools_df = settle(
        shared_keys_df.join(materialize_lookup(key_stats_df), "key")
        .groupBy("variant", "load")
        .agg(pool)
    )
    blocks_df = _with_salt(pools_df, "pool").selectExpr(
        "variant", "salt", "xxhash64(pool, salt) AS block"
    )
    return settle(shared_keys_df.join(blocks_df, "variant"))


def _iter_cuts_by_round(
    suspects_df: DataFrame, sources_df: DataFrame, settings: PassageSettings
) -> Iterator[DataFrame]:
    """Yield the cuts found in each search round."""
    # One hash function is enough to pick a likely first source. Later rounds use all of them.
    single_hash = replace(settings, hashes=1, min_votes=1)
    earliest_df = (
        _explode_min_hashes(sources_df, single_hash)
        .groupBy("key")
        .agg(F.min("first_id").alias("block"))
    )
    pairs_df = (
        _explode_min_hashes(suspects_df, single_hash)
        .join(settle(earliest_df), "key")
        .where("block < first_id")
    )
    votes_df = pairs_df.groupBy("variant", "load", "block").count()
    best_pairs_df = votes_df.groupBy("variant", "load").agg(
        expr("min_by(block, (-count, block)) AS block")
    )
    doc_blocks_df = sources_df.withColumn("block", col("first_id"))
    yield (
        cuts_df := _compare_with_sources(
            best_pairs_df, suspects_df, doc_blocks_df, settings
        )
    )
    if (
        suspects_df := _get_remaining_suspects(suspects_df, cuts_df, settings)
    ).isEmpty():
        return

    shared_keys_df = _pooled(suspects_df, sources_df, settings)
    sources_df = settle(
        sources_df.join(shared_keys_df.select("variant", "block").distinct(), "variant")
    )
    index_df = settle(
        shared_keys_df.groupBy("key", "block", "salt").agg(
            F.min("first_id").alias("source_id")
        )
    )
    max_salt = index_df.agg(F.max("salt")).first()[0] or 0
    salts = range(1)
    while True:
        round_index_df = index_df.where(
            col("salt").between(salts.start, salts.stop - 1)
        )
        pairs_df = (
            _explode_min_hashes(suspects_df, settings)
            .join(round_index_df, "key")
            .where("source_id < first_id")
        )
        pairs_df = pairs_df.groupBy("variant", "load", "block").count()
        pairs_df = pairs_df.where(col("count") >= settings.min_votes)
        yield (
            cuts_df := _compare_with_sources(
                pairs_df, suspects_df, sources_df, settings
            )
        )
        if (
            max_salt in salts
            or (
                suspects_df := _get_remaining_suspects(suspects_df, cuts_df, settings)
            ).isEmpty()
        ):
            return
        salts = range(salts.stop, salts.stop * _WAVE_GROWTH)


def find_cuts(segments_df: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return the spans of each suspect ``variant`` to remove from documents after ``source_id``."""
    variants_df = segments_df.groupBy("is_source", "variant").agg(
        F.min("doc_id").alias("first_id"), first("tokens").alias("tokens")
    )
    variants_df = _with_tile_load(settle(variants_df)).selectExpr(
        "*", "variant AS whole", "0L AS offset", f"{settings.threshold}D AS threshold"
    )
    sources_df = variants_df.where("is_source")
    suspects_df = variants_df.where("not is_source")
    # Only a variant's first document needs a search. Later occurrences are exact duplicates of it.
    exact_cuts_df = suspects_df.selectExpr(
        "variant", "whole", "first_id", "0L", "length(tokens) div 4"
    )
    cuts_df = reduce(
        DataFrame.union,
        [*_iter_cuts_by_round(suspects_df, sources_df, settings), exact_cuts_df],
    )
    return cuts_df.selectExpr("whole AS variant", "source_id", "start", "end")
