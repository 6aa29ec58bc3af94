"""A quality classifier that uses document-level labels to learn which passages matter.

Each document is a bag of passages. The model encodes each passage, pools the encodings with gated
attention (Ilse, Tomczak and Welling, 2018) and scores the result. A low-quality section can thus
determine a long document's score, whereas mean pooling would dilute it.

The encoder takes surface features, such as symbol and repetition rates, and content features: the
mean of learned embeddings of hashed words and word prefixes. Prefixes also cover unseen words.
"""

from __future__ import annotations

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from storecast.llm import arrays, training
from storecast.llm.frames import with_struct_fields
from storecast.llm.training import (
    TrainingSettings,
    Weights,
    load_arrays,
    save_arrays,
    sigmoid,
)

PASSAGE_WORDS = 64
ENCODING_SIZE = 32
ATTENTION_SIZE = 16
EMBEDDING_BITS = 15
EMBEDDING_SIZE = 4
LEARNING_RATE = 0.02

_MAX_WORD_LENGTH = 16
_PREFIX_BYTES = 3
# Byte classes used for frequency features. Unlisted control characters form one extra class.
_BYTE_CLASSES = (
    b"aeiouy",
    b"bcdfghjklmnpqrstvwxz",
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n\r",
    bytes(range(0x80, 0xE0)),
    bytes(range(0xE0, 0x100)),
    *(symbol.encode() for symbol in string.punctuation),
)
_CLASS_OF_BYTE = np.array(
    [
        next((i for i, members in enumerate(_BYTE_CLASSES, 1) if byte in members), 0)
        for byte in range(256)
    ],
    dtype=np.uint8,
)
FEATURE_COUNT = len(_BYTE_CLASSES) + 1 + _MAX_WORD_LENGTH + 4


def _is_duplicate_in_group(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occur more than once in their group."""
    _, inverse, counts = np.unique(
        hashes + group_ids.view("u8"), return_inverse=True, return_counts=True
    )
    return counts[inverse] > 1


@dataclass(frozen=True)
class PassageBags:
    """Passages for a batch of texts, each with one row of ``features`` and a slice of ``tokens``.

    ``bounds`` holds each text's passage offsets, and ``token_bounds`` each passage's token offsets.
    """

    features: np.ndarray
    tokens: np.ndarray
    token_bounds: np.ndarray
    bounds: np.ndarray

    def take(self, texts: np.ndarray) -> PassageBags:
        """Return the bags at the text indices in ``texts``, in the given order."""
        passage_counts = self.bounds[texts + 1] - self.bounds[texts]
        passage_idx = arrays.concat_ranges(self.bounds[texts], passage_counts)
        token_counts = (
            self.token_bounds[passage_idx + 1] - self.token_bounds[passage_idx]
        )
        tokens = self.tokens[
            arrays.concat_ranges(self.token_bounds[passage_idx], token_counts)
        ]
        return PassageBags(
            self.features[passage_idx],
            tokens,
            *map(arrays.bounds_of, (token_counts, passage_counts)),
        )


def extract_passages(texts: pa.Array) -> PassageBags:
    """Split each text evenly into passages of at most ``PASSAGE_WORDS`` words and featurize them.

    A text with no words yields one empty passage. Features are square roots of ratios, quantized
    to 0-255: byte class and word length frequencies, rates of consecutive and within-passage word
    repeats, the rate of trigrams repeated within the text, and relative passage length. Each word
    yields two tokens: one for the whole word and one for its prefix.
    """
    words = arrays.Words.of(texts, fold=False)
    passage_counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    bounds = arrays.bounds_of(passage_counts)
    text_idx = arrays.get_group_indices(bounds)
    position = arrays.concat_ranges(0, passage_counts)
    n_passages = bounds[-1]
    first_word = (
        words.bounds[text_idx]
        + words.counts[text_idx] * position // passage_counts[text_idx]
    )
    first_byte = words.byte_bounds[text_idx]
    first_byte[position > 0] = words.starts[first_word[position > 0]]
    word_bounds = np.append(first_word, words.bounds[-1])
    word_to_passage = arrays.get_group_indices(word_bounds)
    byte_to_passage = arrays.get_group_indices(np.append(first_byte, len(words.data)))

    def compute_frequencies(
        passage_idx: np.ndarray, bins: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            passage_idx * n_bins + bins, minlength=n_passages * n_bins
        ).reshape(n_passages, n_bins)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    hashes = words.hashes()
    word_to_text = text_idx[word_to_passage]
    is_bigram = word_to_text[1:] == word_to_text[:-1]
    is_trigram = word_to_text[2:] == word_to_text[:-2]
    trigrams = arrays.rolling_hashes(hashes, 3)[is_trigram]
    features = [
        compute_frequencies(
            byte_to_passage, _CLASS_OF_BYTE[words.data], len(_BYTE_CLASSES) + 1
        ),
        compute_frequencies(
            word_to_passage,
            np.minimum(words.ends - words.starts, _MAX_WORD_LENGTH) - 1,
            _MAX_WORD_LENGTH,
        ),
        compute_frequencies(
            word_to_passage[1:][is_bigram], (hashes[1:] == hashes[:-1])[is_bigram], 2
        )[:, 1],
        compute_frequencies(
            word_to_passage, _is_duplicate_in_group(hashes, word_to_passage), 2
        )[:, 1],
        compute_frequencies(
            word_to_passage[2:][is_trigram],
            _is_duplicate_in_group(trigrams, word_to_text[2:][is_trigram]),
            2,
        )[:, 1],
        np.bincount(word_to_passage, minlength=n_passages) / PASSAGE_WORDS,
    ]
    prefix_hashes = replace(
        words, ends=np.minimum(words.ends, words.starts + _PREFIX_BYTES)
    ).hashes()
    tokens = np.column_stack([hashes, prefix_hashes]).ravel() >> (64 - EMBEDDING_BITS)
    quantized = np.rint(255 * np.sqrt(np.column_stack(features))).astype(np.uint8)
    return PassageBags(quantized, tokens.astype(np.uint16), 2 * word_bounds, bounds)


class AttentionForwardPass:
    """A forward pass over bags of passages that caches activations for backpropagation."""

    def __init__(self, weights: Weights, bags: PassageBags, centre: np.ndarray) -> None:
        self._weights = weights
        self._tokens = bags.tokens.astype(np.int64)
        self._sizes = np.diff(bags.token_bounds)
        has_tokens = self._sizes > 0
        mean_embeddings = np.zeros((EMBEDDING_SIZE, len(self._sizes)))
        for dim_means, dim_weights in zip(mean_embeddings, weights["embeddings"]):
            sums = np.add.reduceat(
                dim_weights[self._tokens], bags.token_bounds[:-1][has_tokens]
            )
            dim_means[has_tokens] = sums / self._sizes[has_tokens]
        self._inputs = np.hstack([(bags.features - centre) / 255, mean_embeddings.T])
        self._bag = arrays.get_group_indices(bags.bounds)
        bag_starts = bags.bounds[:-1]
        self._encoded = np.tanh(
            self._inputs @ weights["encoder"] + weights["encoder_bias"]
        )
        self._content = np.tanh(self._encoded @ weights["content"])
        self._gate = sigmoid(self._encoded @ weights["gate"])
        attn_logits = (self._content * self._gate) @ weights["attention"]
        exp_logits = np.exp(
            attn_logits - np.maximum.reduceat(attn_logits, bag_starts)[self._bag]
        )
        self.attention = exp_logits / np.add.reduceat(exp_logits, bag_starts)[self._bag]
        self._pooled = np.add.reduceat(
            self.attention[:, None] * self._encoded, bag_starts
        )
        self.scores = sigmoid(self._pooled @ weights["output"] + weights["output_bias"])

    def gradients(self, targets: np.ndarray) -> Weights:
        """Return the gradients of the mean cross-entropy between the scores and ``targets``."""
        weights = self._weights
        bag_idx = self._bag
        content = self._content
        gate = self._gate
        errors = (self.scores - targets) / len(targets)
        passage_errors = errors[bag_idx] * self.attention
        grad_attn_logits = passage_errors * (
            (self._encoded - self._pooled[bag_idx]) @ weights["output"]
        )
        grad_product = np.outer(grad_attn_logits, weights["attention"])
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_encoder = (1 - self._encoded**2) * (
            np.outer(passage_errors, weights["output"])
            + grad_content @ weights["content"].T
            + grad_gate @ weights["gate"].T
        )
        grad_embedding_sums = (
            weights["encoder"][FEATURE_COUNT:]
            @ grad_encoder.T
            / np.maximum(self._sizes, 1)
        )
        grad_tokens = (grad.repeat(self._sizes) for grad in grad_embedding_sums)
        grad_embeddings = [
            np.bincount(self._tokens, grad, 2**EMBEDDING_BITS) for grad in grad_tokens
        ]
        return {
            "embeddings": np.stack(grad_embeddings),
            "encoder": self._inputs.T @ grad_encoder,
            "encoder_bias": grad_encoder.sum(axis=0),
            "content": self._encoded.T @ grad_content,
            "gate": self._encoded.T @ grad_gate,
            "attention": grad_attn_logits @ (content * gate),
            "output": errors @ self._pooled,
            "output_bias": errors.sum(),
        }


def init_weights(seed: int, log_odds: float) -> Weights:
    """Initialize random hidden layers and zero output weights, so all bags start at ``log_odds``.

    Embeddings are initialized to zero and stay zero for tokens absent from the labelled texts.
    """
    rng = np.random.default_rng(seed)

    def init_layer(fan_in: int, *output_dims: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, (fan_in, *output_dims))

    return {
        "embeddings": np.zeros((EMBEDDING_SIZE, 2**EMBEDDING_BITS)),
        "encoder": init_layer(FEATURE_COUNT + EMBEDDING_SIZE, ENCODING_SIZE),
        "encoder_bias": np.zeros(ENCODING_SIZE),
        "content": init_layer(ENCODING_SIZE, ATTENTION_SIZE),
        "gate": init_layer(ENCODING_SIZE, ATTENTION_SIZE),
        "attention": init_layer(ATTENTION_SIZE),
        "output": np.zeros(ENCODING_SIZE),
        "output_bias": np.array(log_odds),
    }


@dataclass(frozen=True)
class QualityModel:
    """Trained weights and the training sample's feature means, which are used to centre inputs."""

    weights: Weights
    centre: np.ndarray

    def assess(self, texts: pa.Array) -> pa.StructArray:
        """Return the ``score`` and ``attention`` weights for each text."""
        bags = extract_passages(texts)
        forward_pass = AttentionForwardPass(self.weights, bags, self.centre)
        attention = pa.ListArray.from_arrays(
            np.int32(bags.bounds), np.float32(forward_pass.attention)
        )
        # Round for reproducibility: matmul rounding error depends on a text's position in the batch.
        scores = forward_pass.scores.round(9)
        return pa.StructArray.from_arrays(
            [pa.array(scores), attention], ["score", "attention"]
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that a text is high quality, and per-passage ``attention``.

        Only ``text`` is read, and null is treated as empty. Rows are scored independently, without
        a shuffle, so null ids and duplicate rows are preserved. Existing ``score`` and
        ``attention`` columns are replaced.
        """
        score_udf = arrays.make_text_udf(
            self.assess, "score double, attention array<float>"
        )
        return with_struct_fields(docs, score_udf("text"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a file so that later jobs can score without labels or retraining."""
        save_arrays(spark, path, "quality", {**self.weights, "centre": self.centre})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a saved model. It produces the same scores as the original."""
        weights = load_arrays(spark, path, "quality")
        centre = weights.pop("centre")
        return cls(weights, centre)


def _featurize_texts(texts: pa.Array) -> pa.StructArray:
    bags = extract_passages(texts)
    columns = {
        "features": (bags.bounds * FEATURE_COUNT, bags.features.ravel().view(np.int8)),
        "tokens": (bags.token_bounds[bags.bounds], bags.tokens.view(np.int16)),
        "sizes": (bags.bounds, np.int16(np.diff(bags.token_bounds))),
    }
    list_arrays = [
        pa.ListArray.from_arrays(np.int32(offsets), values)
        for offsets, values in columns.values()
    ]
    return pa.StructArray.from_arrays(list_arrays, list(columns))


def _collect_bags(sample_df: DataFrame) -> tuple[pa.Table, PassageBags]:
    """Featurize the sample on the executors and collect its ids, labels and passage bags."""
    featurize_udf = arrays.make_text_udf(
        _featurize_texts,
        "features array<tinyint>, tokens array<smallint>, sizes array<smallint>",
    )
    table = with_struct_fields(sample_df, featurize_udf("text")).drop("text").toArrow()
    features, tokens, token_counts = (
        pc.list_flatten(column).to_numpy() for column in table.columns[2:]
    )
    features = features.view(np.uint8).reshape(-1, FEATURE_COUNT)
    passage_counts = pc.list_value_length(table["sizes"]).to_numpy()
    bags = PassageBags(
        features,
        tokens.view(np.uint16),
        *map(arrays.bounds_of, (token_counts, passage_counts)),
    )
    return table.select(["doc_id", "label"]), bags


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    settings: TrainingSettings = TrainingSettings(),
    penalty: float = 0.1,
) -> QualityModel:
    """Train a quality model on the documents listed in ``labels`` (``doc_id`` and a 0/1 column).

    Passages are featurized on the executors; ``penalty`` is the L2 penalty on the summed loss.
    Nulls and duplicates are handled as in ``sample_labelled_docs``. With no labels, every text
    scores just under 0.5.
    """
    table, bags = _collect_bags(
        training.sample_labelled_docs(docs, labels, label, settings)
    )
    id_order = np.argsort(table["doc_id"].to_numpy())
    targets = table["label"].to_numpy().astype(float)
    centre = bags.features.sum(axis=0, dtype=np.int64) / max(len(bags.features), 1)

    def compute_gradients(weights: Weights, batch_idx: np.ndarray) -> Weights:
        forward_pass = AttentionForwardPass(
            weights, bags.take(id_order[batch_idx]), centre
        )
        grads = forward_pass.gradients(targets[id_order[batch_idx]])
        return {
            name: grads[name] + penalty / len(targets) * weights[name]
            for name in weights
        }

    initial_weights = init_weights(settings.seed, training.prior_log_odds(targets))
    fitted_weights = training.minimise_with_adam(
        initial_weights, compute_gradients, len(targets), LEARNING_RATE, settings
    )
    return QualityModel(fitted_weights, centre)
