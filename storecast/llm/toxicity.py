"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes ratios.

Scaling each n-gram by its log-count ratio (Wang and Manning, 2012) lets a regularised linear model
favour the n-grams that naive Bayes finds discriminative. Unlike word features, character n-grams
also match inflected, concatenated and obfuscated insults.

The model is trained on all hashed n-grams with an elastic net penalty, which leaves nearly all
weights at zero, so it is fitted on a working set. After each fit, the gradient of every n-gram is
computed on the cluster, and n-grams whose gradient exceeds the L1 penalty are added to the set.
Training stops when there are none left to add.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from storecast.llm import arrays, training
from storecast.llm.frames import settle
from storecast.llm.training import (
    TrainingSettings,
    Weights,
    load_arrays,
    save_arrays,
    sigmoid,
)

NGRAM_LENGTHS = range(4, 8)
HASH_BITS = 22
LEARNING_RATE = 0.05
PENALTY = 1.0
# Ratio of the L2 penalty to the L1 penalty. With L1 alone, an insult would get zero weight if it
# happened to co-occur with other insults in the labelled texts.
RIDGE_RATIO = 10

_BUCKETS, _BLOCKS, _FETCHES = 2**HASH_BITS, 256, 4
# The working set starts with this many n-grams and can double in each iteration.
_INITIAL_WORKING_SET_SIZE = 2048
# Characters processed per slice. Counting needs about 200 bytes of memory per character.
_SLICE_SIZE = 128 * 1024
# Gradients are summed in fixed point at this resolution, so the result is order-independent.
_GRADIENT_UNIT = 2.0**-20


def _ngram_buckets(characters: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram length with the hash bucket of the n-gram starting at each position."""
    characters = np.maximum(characters, ord(" "))
    hashes = np.zeros(len(characters) + 1, dtype=np.uint64)
    for length in range(1, NGRAM_LENGTHS.stop):
        hashes = hashes[:-1]
        hashes += characters[length - 1 :]
        hashes *= arrays.GOLDEN_GAMMA
        if length in NGRAM_LENGTHS:
            yield length, (hashes >> (64 - HASH_BITS)).view(np.int64)


def _count_long_text_ngrams(characters: np.ndarray) -> np.ndarray:
    """Count n-grams per bucket, using overlapping slices so that none is lost at a boundary."""
    counts = np.zeros(_BUCKETS, dtype=np.int64)
    for start in range(0, len(characters), _SLICE_SIZE):
        end = start + _SLICE_SIZE + NGRAM_LENGTHS[-1] - 1
        for _, buckets in _ngram_buckets(characters[start:end]):
            np.add.at(counts, buckets[:_SLICE_SIZE], 1)
    return counts


def ngram_counts(
    texts: pa.Array, selected_buckets: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each n-gram's row index, hash bucket and log-scaled count, sorted by row and bucket.

    Texts are lower-cased and padded with a space at both ends; control characters are treated as
    spaces. A count ``c`` is scaled to ``1 + floor(log2(c))``. If ``selected_buckets`` is given,
    only those buckets are returned.
    """
    lowered = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    padded = pc.binary_join_element_wise("", lowered, "", " ")
    is_long = pc.greater(pc.binary_length(padded), _SLICE_SIZE)
    is_selected = np.full(_BUCKETS, selected_buckets is None)
    if selected_buckets is not None:
        is_selected[selected_buckets] = True

    characters, offsets = arrays.code_points(pc.if_else(is_long, "", padded))
    rows = arrays.get_group_indices(offsets)
    key_chunks = []
    for length, buckets in _ngram_buckets(characters):
        starts = np.flatnonzero(is_selected[buckets])
        starts = starts[rows[starts] == rows[starts + length - 1]]
        key_chunks.append(rows[starts] << HASH_BITS | buckets[starts])
    keys, counts = np.unique(np.concatenate(key_chunks), return_counts=True)

    for row in pc.indices_nonzero(is_long).to_pylist():
        row_counts = _count_long_text_ngrams(
            arrays.code_points(padded[row : row + 1])[0]
        )
        buckets = np.flatnonzero(row_counts * is_selected)
        pos = keys.searchsorted(row << HASH_BITS)
        keys = np.insert(keys, pos, row << HASH_BITS | buckets)
        counts = np.insert(counts, pos, row_counts[buckets])
    return keys >> HASH_BITS, keys & (_BUCKETS - 1), np.frexp(counts)[1]


def _length_norm_factors(texts: pa.Array) -> np.ndarray:
    """Return the length normalisation factor for each text's counts.

    Spurious matches accumulate in long texts, so the factor decreases with length, but slowly
    enough that a single abusive paragraph still affects the score.
    """
    return np.sqrt(1000 / (pc.utf8_length(texts).fill_null(0).to_numpy() + 200))


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: sorted ``buckets`` with non-zero weights and log-count ratios."""

    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float = 0.0

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix of the texts in COO format (row, column, value)."""
        row, bucket, count = ngram_counts(texts, self.buckets)
        column = np.searchsorted(self.buckets, bucket)
        return (
            row,
            column,
            count * self.ratios[column] * _length_norm_factors(texts)[row],
        )

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        row, column, value = self.features(texts)
        margins = np.bincount(row, value * self.weights[column], minlength=len(texts))
        return pa.array(sigmoid(margins + self.bias))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability from 0 to 1 that the full text is toxic.

        Only ``text`` is read. Very long texts are processed in slices, and null is treated as
        empty. Rows are scored independently, with no shuffle, so null ids, duplicate rows and all
        other columns are preserved.
        """
        score_udf = arrays.make_text_udf(self.probabilities, "double", _SLICE_SIZE)
        return docs.withColumn("score", score_udf("text"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a file so that later jobs can score without labels or retraining."""
        params = {name: np.asarray(value) for name, value in vars(self).items()}
        save_arrays(spark, path, "toxicity", params)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a saved model, which produces the same scores as the original."""
        params = load_arrays(spark, path, "toxicity")
        return cls(
            params["buckets"],
            params["ratios"],
            params["weights"],
            float(params["bias"]),
        )


def _serialize_block(block_id: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"block": [block_id], "values": [values.tobytes()]})


def _sum_by_bucket(
    sample: DataFrame, weight_fn: Callable[[pa.RecordBatch], np.ndarray], width: int
) -> np.ndarray:
    """Compute ``width`` weighted sums of the log-scaled n-gram counts for each bucket.

    ``weight_fn`` returns ``width`` integer weights per text. Each task accumulates into one
    fixed-size vector. The non-zero entries of its blocks are summed exactly on the cluster, and the
    results are fetched to the driver one partition at a time in single precision.
    """

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((width, _BUCKETS), dtype=np.int64)
        for batch in arrays.split_batches(batches, _SLICE_SIZE):
            row, bucket, count = ngram_counts(batch["text"])
            for total, weights in zip(
                totals, weight_fn(batch).astype(np.int64), strict=True
            ):
                np.add.at(total, bucket, count * weights[row])
        for block_id, block in enumerate(totals.reshape(_BLOCKS, -1)):
            if len(indices := np.flatnonzero(block)):
                yield _serialize_block(block_id, np.stack([indices, block[indices]]))

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(
            lambda: np.zeros(width * _BUCKETS // _BLOCKS, dtype=np.int64)
        )
        for batch in batches:
            for block_id, payload in zip(batch["block"].to_pylist(), batch["values"]):
                indices, partial_sums = np.frombuffer(
                    payload.as_py(), np.int64
                ).reshape(2, -1)
                totals[block_id][indices] += partial_sums
        return (
            _serialize_block(block_id, np.float32(block))
            for block_id, block in totals.items()
        )

    schema = "block bigint, values binary"
    sums = np.zeros((width, _BUCKETS), dtype=np.float32)
    blocks = (
        sample.mapInArrow(sum_partition, schema)
        .repartition("block")
        .mapInArrow(merge, schema)
    )
    for block_id, block in settle(blocks).coalesce(_FETCHES).toLocalIterator():
        sums.reshape(_BLOCKS, -1)[block_id] = np.frombuffer(block, np.float32)
    return sums


def _compute_ratios_and_significance(
    sample: DataFrame,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bucket's log-count ratio and a score of how much its rate differs by class."""

    def get_class_indicators(batch: pa.RecordBatch) -> np.ndarray:
        is_toxic = batch["label"].to_numpy(zero_copy_only=False)
        return np.stack([is_toxic, ~is_toxic])

    rates = _sum_by_bucket(sample, get_class_indicators, width=2)
    totals = np.maximum(rates.sum(axis=1, keepdims=True, dtype=float), 1)
    rates /= totals
    # Smooth with two pseudo-counts, split in proportion to each class's share of the text, so that
    # the ratios of rare n-grams stay near 0.
    rates += 2 / totals.sum()
    toxic_rates, clean_rates = rates
    ratios = np.log(toxic_rates / clean_rates)
    return ratios, (toxic_rates - clean_rates) * ratios


def _compute_gradients(
    sample: DataFrame, model: ToxicityModel, ratios: np.ndarray
) -> np.ndarray:
    """Return the absolute gradient of the summed loss with respect to each bucket's weight."""

    def compute_residuals(batch: pa.RecordBatch) -> np.ndarray:
        texts = batch["text"]
        is_toxic = batch["label"].to_numpy(zero_copy_only=False)
        residuals = model.probabilities(texts).to_numpy() - is_toxic
        return np.rint(residuals * _length_norm_factors(texts) / _GRADIENT_UNIT)[
            np.newaxis
        ]

    (gradients,) = _sum_by_bucket(sample, compute_residuals, width=1)
    gradients *= ratios
    gradients *= _GRADIENT_UNIT
    return np.abs(gradients, out=gradients)


def _collect_features(sample: DataFrame, model: ToxicityModel) -> pa.Table:
    def to_sparse_rows(texts: pa.Array) -> pa.Array:
        row, column, value = model.features(texts)
        offsets = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
        fields = (column.astype(np.int32), value.astype(np.float32))
        lists = [pa.ListArray.from_arrays(offsets, field) for field in fields]
        return pa.StructArray.from_arrays(lists, ["columns", "values"])

    row_schema = "columns array<int>, values array<float>"
    encode_udf = arrays.make_text_udf(to_sparse_rows, row_schema, _SLICE_SIZE)
    encoded_df = sample.select("doc_id", "label", encode_udf("text").alias("row"))
    return encoded_df.select("doc_id", "label", "row.*").toArrow().sort_by("doc_id")


def _fit(
    sample: DataFrame, model: ToxicityModel, penalty: float, settings: TrainingSettings
) -> ToxicityModel:
    """Fit the weights of the model's buckets and drop the buckets with zero weight."""
    table = _collect_features(sample, model)
    targets = table["label"].to_numpy().astype(float)
    nnz = pc.list_value_length(table["columns"]).to_numpy()
    offsets = arrays.bounds_of(nnz)
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )

    def compute_gradients(weights: Weights, batch: np.ndarray) -> Weights:
        idx = arrays.concat_ranges(offsets[batch], nnz[batch])
        row = np.repeat(np.arange(len(batch)), nnz[batch])
        column = columns[idx]
        value = values[idx]
        margins = np.bincount(
            row, value * weights["ngrams"][column], minlength=len(batch)
        )
        errors = (sigmoid(margins + weights["bias"]) - targets[batch]) / len(batch)
        grads = np.bincount(column, value * errors[row], minlength=len(model.buckets))
        return {
            "ngrams": grads + RIDGE_RATIO * l1_coef * weights["ngrams"],
            "bias": errors.sum(),
        }

    l1_coef = penalty / max(len(targets), 1)
    initial_weights = {
        "ngrams": model.weights,
        "bias": np.array(training.prior_log_odds(targets)),
    }
    fitted = training.minimise_with_adam(
        initial_weights,
        compute_gradients,
        len(targets),
        LEARNING_RATE,
        settings,
        l1={"ngrams": l1_coef},
    )
    mask = fitted["ngrams"] != 0
    bias = float(fitted["bias"])
    return ToxicityModel(
        model.buckets[mask], model.ratios[mask], fitted["ngrams"][mask], bias
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    settings: TrainingSettings = TrainingSettings(),
    penalty: float = PENALTY,
) -> ToxicityModel:
    """Train a model on the documents that appear in ``labels`` (``doc_id`` and a 0/1 column).

    ``penalty`` is the L1 penalty on the summed loss and is the only control on how many n-grams are
    selected. N-grams that always co-occur get equal weights. Nulls and duplicates are handled as in
    ``sample_labelled_docs``. With no labels, every text scores just under 0.5.
    """
    sample = training.sample_labelled_docs(docs, labels, label, settings)
    ratios, scores = _compute_ratios_and_significance(sample)
    active = np.empty(0, dtype=np.int64)
    while True:
        # Add the top-scoring buckets to the working set, including any ties at the cutoff.
        top_scores = np.sort(scores[scores > 0])[
            -max(len(active), _INITIAL_WORKING_SET_SIZE) :
        ]
        active = np.union1d(
            active, np.flatnonzero(scores >= top_scores.min(initial=np.inf))
        )
        initial_model = ToxicityModel(
            active, ratios[active].astype(float), np.zeros(len(active))
        )
        model = _fit(sample, initial_model, penalty, settings)
        scores = _compute_gradients(sample, model, ratios) - penalty
        scores[active] = 0
        if scores.max() <= 0:
            return model
