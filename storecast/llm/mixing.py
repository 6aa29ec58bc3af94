"""Mix sources to target weights, where a document may belong to several sources.

Documents with the same set of sources, a *pattern*, are interchangeable. Spark sums the tokens per
pattern, a min-cost flow allocates each pattern's tokens to its sources, and Spark then samples the
documents.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_repeat,
    array_size,
    array_sort,
    arrays_zip,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    greatest,
    inline,
    lit,
    posexplode,
    regexp_count,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from storecast.llm.frames import (
    settle,
    get_shuffle_partitions,
    unique_column_name,
    with_struct_fields,
)
from storecast.operators.joins import join_lookup

Source = str | None
SourcePattern = tuple[Source, ...]

# Number of times the marginal cost of a pattern's tokens increases per epoch.
COST_STEPS_PER_EPOCH = 16
# Number of adjacent documents (up to twice this) that may be reordered where a source's range ends.
_BOUNDARY_NEIGHBOURS = 32


@dataclass(frozen=True)
class MixPlan:
    """Tokens per pattern, target tokens per source, and the allocation from patterns to sources."""

    pattern_sizes: Mapping[SourcePattern, int]
    targets: Mapping[Source, float]
    flows: Mapping[tuple[SourcePattern, Source], int]


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def _pattern_and_size(sources: Column, size: Column) -> tuple[Column, Column]:
    names = coalesce(sources.cast("array<string>"), array().cast("array<string>"))
    tokens = greatest(size.cast("bigint"), lit(0))
    return array_sort(array_distinct(names)).alias("pattern"), tokens.alias("size")


def pattern_sizes(
    docs: DataFrame, sources: Column, size: Column, max_patterns: int = 1_000_000
) -> dict[SourcePattern, int]:
    """Return the total ``size`` for each distinct set of ``sources``, an array of names.

    The result is collected to the driver, so exceeding ``max_patterns`` raises ``ValueError``.
    """
    totals = (
        docs.select(*_pattern_and_size(sources, size)).groupBy("pattern").sum("size")
    )
    rows = totals.take(max_patterns + 1)
    if len(rows) > max_patterns:
        raise ValueError(
            f"Over {max_patterns} sets of sources; group them or raise max_patterns"
        )
    return {tuple(pattern): total for pattern, total in sorted(rows, key=repr)}


def count_tokens_by_source(patterns: Mapping[SourcePattern, int]) -> dict[Source, int]:
    """Return the tokens available to each source, sorted by name (code point order, null last)."""
    sizes: Counter[Source] = Counter()
    for pattern, size in patterns.items():
        sizes.update(dict.fromkeys(pattern, size))
    return {
        name: sizes[name]
        for name in sorted(sizes, key=lambda name: (name is None, name))
    }


def allocate_capped_budget(
    budget: float, weights: Mapping[Source, float], limits: Mapping[Source, float]
) -> dict[Source, float]:
    """Allocate a budget by weight, redistributing any excess over a source's limit to the others."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights cannot be negative")
    shares = dict.fromkeys(limits, 0.0)
    weighted_sources = [source for source in limits if weights.get(source)]
    remaining_weight = sum(weights[source] for source in weighted_sources)
    for source in sorted(
        weighted_sources, key=lambda source: limits[source] / weights[source]
    ):
        share = budget * weights[source] / max(remaining_weight, weights[source])
        shares[source] = float(min(limits[source], share))
        budget -= shares[source]
        remaining_weight -= weights[source]
    return shares


class _FlowNetwork:
    """The residual graph between patterns and sources."""

    def __init__(self, quotas: Mapping[Source, int]) -> None:
        self.wanted = Counter(quotas)
        self.supplied: dict[Source, Counter[SourcePattern]] = defaultdict(Counter)
        self._dead_ends: set[Source] = set()

    def _paths(
        self, start: SourcePattern
    ) -> Iterator[list[tuple[SourcePattern, Source]]]:
        """Yield a path to each reachable source (BFS). Each pattern displaces the next one's flow."""
        queue, visited = deque([[]]), set()
        while queue:
            path = queue.popleft()
            suppliers = self.supplied[path[-1][1]] if path else {start: 1}
            for pattern in filter(suppliers.get, suppliers):
                for source in pattern:
                    if source not in visited and source not in self._dead_ends:
                        visited.add(source)
                        queue.append([*path, (pattern, source)])
                        yield queue[-1]
        # No visited source has quota left, and none can regain any, so skip them in later searches.
        self._dead_ends |= visited

    def _path(self, start: SourcePattern) -> list[tuple[SourcePattern, Source]]:
        return next(
            (path for path in self._paths(start) if self.wanted[path[-1][1]] > 0), []
        )

    def push(self, start: SourcePattern, tokens: int) -> None:
        """Push up to ``tokens`` from a pattern along augmenting paths to sources with quota left."""
        while tokens and (path := self._path(start)):
            reverse_arcs = [
                (pattern, source) for (_, source), (pattern, _) in zip(path, path[1:])
            ]
            capacities = (
                self.supplied[source][pattern] for pattern, source in reverse_arcs
            )
            amount = min(tokens, self.wanted[path[-1][1]], *capacities)
            for pattern, source in path:
                self.supplied[source][pattern] += amount
            for pattern, source in reverse_arcs:
                self.supplied[source][pattern] -= amount
            self.wanted[path[-1][1]] -= amount
            tokens -= amount


def solve_token_flow(
    patterns: Mapping[SourcePattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[tuple[SourcePattern, Source], int]:
    """Compute the min-cost maximum flow from patterns to sources, capped by the quotas.

    A pattern's tokens enter through parallel arcs of increasing cost, so repetition has a convex
    cost and is spread as evenly as source membership allows. All other arcs have zero cost, so the
    successive shortest path algorithm reduces to saturating the entry arcs in order of cost.
    """
    network = _FlowNetwork(quotas)
    for step in range(max_epochs * COST_STEPS_PER_EPOCH):
        for pattern, size in patterns.items():
            used = size * step // COST_STEPS_PER_EPOCH
            network.push(pattern, size * (step + 1) // COST_STEPS_PER_EPOCH - used)
    return {
        (pattern, source): tokens
        for source, suppliers in network.supplied.items()
        for pattern, tokens in (+suppliers).items()
    }


def plan_mix(
    patterns: Mapping[SourcePattern, int],
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: int = 2,
) -> MixPlan:
    """Plan a mix of ``budget`` tokens that uses no document more than ``max_epochs`` times.

    A source without a weight is allocated no tokens. Sources that overlap too much to all reach
    their targets get as much as the repetition limit allows.
    """
    limits = {
        source: max_epochs * size
        for source, size in count_tokens_by_source(patterns).items()
    }
    targets = allocate_capped_budget(budget, weights, limits)
    quotas = {source: round(target) for source, target in targets.items()}
    return MixPlan(patterns, targets, solve_token_flow(patterns, quotas, max_epochs))


def _build_source_ranges(spark: SparkSession, plan: MixPlan) -> DataFrame:
    """Assign each source a consecutive range (``claims``) of each pattern's cyclic token sequence."""
    range_type = pa.struct(
        {"source": pa.string(), "start": pa.int64(), "end": pa.int64()}
    )
    schema = {
        "pattern": pa.list_(pa.string()),
        "lap": pa.int64(),
        "claims": pa.list_(range_type),
    }
    rows = []
    for pattern, size in plan.pattern_sizes.items():
        source_ranges, end = [], 0
        for source in pattern:
            start = end
            end = end + plan.flows.get((pattern, source), 0)
            source_ranges.append({"source": source, "start": start, "end": end})
        rows.append({"pattern": pattern, "lap": size, "claims": source_ranges})
    return spark.createDataFrame(pa.Table.from_pylist(rows, pa.schema(schema)))


def _find_closest_subset_sum(sizes: Sequence[int], target: int) -> set[int]:
    """Return the indices of the sizes whose sum is closest to ``target``, preferring earlier ones."""
    # Reachable sums are stored as an integer bitset, quantized to about a million values at most.
    step = sum(sizes) // 2**20 + 1
    scaled_sizes = [round(size / step) for size in sizes]
    reachable = [1]
    for scaled_size in scaled_sizes:
        reachable.append(reachable[-1] | reachable[-1] << scaled_size)
    scaled_target = max(round(target / step), 0)
    above, below = divmod(reachable[-1], 2 ** (scaled_target + 1))
    candidates = [below.bit_length() - 1] + [
        scaled_target + (above & -above).bit_length()
    ] * (above > 0)
    remaining = min(candidates, key=lambda total: abs(total - scaled_target))
    selected = set()
    for i in reversed(range(len(sizes))):
        if not reachable[i] >> remaining & 1:
            selected.add(i)
            remaining -= scaled_sizes[i]
    return selected


def _align_to_boundaries(
    starts: list[int], sizes: list[int], edges: list[int]
) -> list[int]:
    """Return new start offsets that reorder adjacent documents so one ends closest to each edge."""
    pending, new_starts, offset = list(range(len(sizes))), list(starts), starts[0]
    for edge in [*sorted(edges), None]:
        selected = range(len(pending))
        if edge is not None:
            selected = _find_closest_subset_sum(
                [sizes[doc_idx] for doc_idx in pending], edge - offset
            )
        for doc_idx in (pending[i] for i in sorted(selected)):
            new_starts[doc_idx], offset = offset, offset + sizes[doc_idx]
        pending = [doc_idx for i, doc_idx in enumerate(pending) if i not in selected]
    return new_starts


def _exclusive_cumsum(window: WindowSpec, column: str) -> Column:
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        column
    )


def _compute_hash_range_offsets(hashed_docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Compute token and document offsets per pattern and hash range, and join the source ranges."""
    pattern_window = Window.partitionBy("pattern").orderBy("range")
    totals = hashed_docs.groupBy("pattern", "range").agg(
        F.sum("size").alias("tokens"), F.sum("is_filled").alias("documents")
    )
    return totals.select(
        "pattern",
        "range",
        _exclusive_cumsum(pattern_window, "tokens").alias("start"),
        _exclusive_cumsum(pattern_window, "documents").alias("number"),
        F.sum("documents").over(Window.partitionBy("pattern")).alias("documents"),
    ).join(_build_source_ranges(hashed_docs.sparkSession, plan), "pattern", "left")


def _with_token_offsets(hashed_docs: DataFrame, hash_ranges: DataFrame) -> DataFrame:
    """Add each document's token offset (``start``) and index (``number``) within its pattern.

    The pattern's source ranges (``claims``) are joined in as well.
    """
    range_window = Window.partitionBy("pattern", "range").orderBy("ticket", "size")
    return hashed_docs.join(hash_ranges, ["pattern", "range"]).withColumns(
        {
            "start": col("start") + _exclusive_cumsum(range_window, "size"),
            "number": col("number") + _exclusive_cumsum(range_window, "is_filled"),
        }
    )


def _compute_boundary_adjustments(offsets: DataFrame) -> DataFrame:
    """Return (``pattern``, ``start``, ``moved``) rows for documents near each source range's end."""
    group = expr(
        f"least(number div {_BOUNDARY_NEIGHBOURS}, documents div {_BOUNDARY_NEIGHBOURS} - 1)"
    )
    edges_in_doc = F.filter(
        transform("claims", lambda source_range: source_range["end"] % col("lap")),
        lambda edge: (col("start") <= edge) & (edge < col("start") + col("size")),
    )
    offsets = offsets.where("size > 0 AND lap > 0").withColumns(
        {"group": group, "edges": edges_in_doc}
    )
    offsets = settle(offsets.select("pattern", "group", "start", "size", "edges"))
    boundary_docs = offsets.join(
        offsets.where(array_max("edges") > 0), ["pattern", "group"], "left_semi"
    )
    groups = boundary_docs.groupBy("pattern", "group").agg(
        sort_array(collect_list(struct("start", "size"))).alias("members"),
        flatten(collect_list("edges")).alias("edges"),
    )

    @arrow_udf("array<bigint>")
    def align_starts(*columns: pa.Array) -> pa.Array:
        rows = map(_align_to_boundaries, *(column.to_pylist() for column in columns))
        return pa.array(rows, pa.list_(pa.int64()))

    start_pairs = arrays_zip(
        "members.start", align_starts("members.start", "members.size", "edges")
    )
    return settle(groups.select("pattern", inline(start_pairs).alias("start", "moved")))


def select_documents(
    docs: DataFrame,
    plan: MixPlan,
    sources: Column,
    size: Column,
    seed: int = 0,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add ``draws``, the source of each draw of a document, and ``taken``, the total tokens drawn.

    A pattern's documents form a cyclic token sequence, ordered by a seeded hash of ``keys``. Each
    source is assigned a range of that sequence and draws every document whose midpoint is in it.
    Documents are never split, but those near the end of a range are reordered to fill it as closely
    as possible. Draw counts within a pattern differ by at most one. Offsets are summed per hash
    range, which spreads a large source across partitions.

    A null name is treated as a regular source. Rows without sources, or with a null, zero or
    negative size, are never drawn. Duplicate rows count separately; rows with equal ``keys``
    (including nulls) and size are treated as interchangeable. Existing ``draws`` and ``taken``
    columns are replaced.
    """
    sort_hash = xxhash64(lit(seed), *keys)
    range_bits = (4 * get_shuffle_partitions(docs)).bit_length()
    hashed_docs = docs.select(
        struct("*").alias("row"),
        *_pattern_and_size(sources, size),
        sort_hash.alias("ticket"),
    ).withColumns(
        {
            "range": shiftright("ticket", 64 - range_bits),
            "is_filled": (col("size") > 0).cast("int"),
        }
    )
    sizes = settle(hashed_docs.drop("row"))
    hash_ranges = settle(_compute_hash_range_offsets(sizes, plan))
    adjustments = _compute_boundary_adjustments(_with_token_offsets(sizes, hash_ranges))
    midpoint = coalesce("moved", "start") + shiftright("size", 1)

    def count_draws_before(offset: Column) -> Column:
        return call_function("div", offset - col("middle") + col("lap") - 1, col("lap"))

    def build_draws(source_range: Column) -> Column:
        count = count_draws_before(source_range["end"]) - count_draws_before(
            source_range["start"]
        )
        return array_repeat(source_range["source"], count.cast("int"))

    is_eligible = (col("size") > 0) & (col("middle") < col("lap"))
    draws = when(is_eligible, flatten(transform("claims", build_draws))).otherwise(
        array()
    )
    result = struct(
        draws.alias("draws"), (array_size(draws) * col("size")).alias("taken")
    )
    result_col = unique_column_name(docs, "outcome")
    joined = join_lookup(
        _with_token_offsets(hashed_docs, hash_ranges),
        adjustments,
        ["pattern", "start"],
        "left",
    )
    joined = joined.withColumn("middle", midpoint)
    return with_struct_fields(
        joined.select("row.*", result.alias(result_col)), col(result_col)
    ).drop(result_col)


def explode_draws(selected: DataFrame) -> DataFrame:
    """Return the mixed corpus: one row per draw, with its index ``epoch`` and source ``drawn_for``."""
    docs = selected.drop("epoch", "drawn_for", "taken")
    return docs.select("*", posexplode("draws").alias("epoch", "drawn_for")).drop(
        "draws"
    )
