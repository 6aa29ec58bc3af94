"""Shared text classifier utilities: holdout split, sampling, optimiser and model persistence."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from storecast.llm.frames import select_texts_with_id, settle
from storecast.sources.files import read_json, write_json

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class TrainingSettings:
    """Training configuration. ``max_documents`` and ``max_text_bytes`` cap the labelled sample.

    The sample's features are held in driver memory. These limits do not apply to scoring.
    """

    max_documents: int = 20_000
    max_text_bytes: int = 96 * 1024**2
    steps: int = 1000
    batch_size: int = 128
    seed: int = 0


def is_held_out(doc_id: Column | str = "doc_id", folds: int = 5) -> Column:
    """Return whether a document is in the evaluation fold, assigned by the CRC-32 of its id."""
    doc_id = col(doc_id) if isinstance(doc_id, str) else doc_id
    return coalesce(crc32(doc_id.cast("string")) % folds == 0, lit(False))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label: str, settings: TrainingSettings
) -> DataFrame:
    """Return a seeded sample of labelled documents: ``doc_id``, boolean ``label``, full ``text``.

    Rows with a null id or label are dropped. Documents are deduplicated by id: the label is
    positive if any of the id's labels is non-zero, and the lexicographically greatest text is kept.
    """
    texts = select_texts_with_id(docs)
    label_df = labels.select(
        "doc_id", (col(label).cast("int") != 0).alias("label")
    ).dropna()
    label_df = label_df.groupBy("doc_id").agg(F.max("label").alias("label"))
    id_hash = xxhash64(lit(settings.seed), col("doc_id").cast("bigint"))
    ids = (
        label_df.join(texts, "doc_id", "left_semi")
        .orderBy(id_hash)
        .limit(settings.max_documents)
    )
    size = coalesce(octet_length("text"), lit(0))
    sample = texts.where(size <= settings.max_text_bytes).join(
        broadcast(settle(ids)), "doc_id"
    )
    sample = settle(sample.groupBy("doc_id", "label").agg(F.max("text").alias("text")))

    sizes = (
        sample.select(id_hash.alias("ticket"), size.alias("size"))
        .toArrow()
        .sort_by("ticket")
    )
    overflow = sizes["ticket"].filter(
        np.cumsum(sizes["size"].to_numpy()) > settings.max_text_bytes
    )
    return sample.where(id_hash < overflow[0].as_py()) if len(overflow) else sample


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the smoothed log-odds of a positive label, just below 0 if there are no labels."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1.001)))


def minimise_with_adam(
    weights: Weights,
    gradient_fn: Callable[[Weights, np.ndarray], Weights],
    n_examples: int,
    base_lr: float,
    settings: TrainingSettings,
    l1: Mapping[str, float] | None = None,
) -> Weights:
    """Run Adam on seeded mini-batches of example indices, with linear learning rate decay to zero.

    ``l1`` maps weight names to L1 penalties, applied by soft thresholding after each step.
    """
    rng = np.random.default_rng(settings.seed)
    weights = {name: value.copy() for name, value in weights.items()}
    first_moment = dict.fromkeys(weights, 0.0)
    second_moment = dict.fromkeys(weights, 0.0)
    for t in range(1, settings.steps + 1 if n_examples else 0):
        batch = rng.choice(
            n_examples, min(settings.batch_size, n_examples), replace=False
        )
        lr = (
            base_lr
            * (1 - (t - 1) / settings.steps)
            * (1 - 0.999**t) ** 0.5
            / (1 - 0.9**t)
        )
        for name, gradient in gradient_fn(weights, batch).items():
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
            second_moment[name] = 0.999 * second_moment[name] + 0.001 * gradient**2
            step_size = lr / (np.sqrt(second_moment[name]) + 1e-8)
            weights[name] -= step_size * first_moment[name]
            if l1 and name in l1:
                weights[name] -= np.clip(
                    weights[name], -step_size * l1[name], step_size * l1[name]
                )
    return weights


def save_arrays(
    spark: SparkSession, path: str, model_type: str, params: Weights
) -> None:
    """Write a model's arrays to a single JSON file on any file system that Spark can access."""
    data = {
        name: {"type": arr.dtype.name, "values": arr.tolist()}
        for name, arr in params.items()
    }
    write_json(spark, path, {"kind": model_type, "arrays": data})


def load_arrays(spark: SparkSession, path: str, model_type: str) -> Weights:
    """Load the arrays exactly as saved. Raise ``ValueError`` if ``model_type`` does not match."""
    saved = read_json(spark, path)
    if saved.get("kind") != model_type:
        raise ValueError(f"{path} holds no {model_type} model")
    return {
        name: np.array(spec["values"], spec["type"])
        for name, spec in saved["arrays"].items()
    }
