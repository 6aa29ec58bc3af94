"""Build a training mix from raw documents: filter, deduplicate, decontaminate and sample.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` contains the ``documents``, ``labels`` and ``benchmark`` tables. Every stage takes the
session, the previous stage's output and that directory. Stages accept empty tables, nulls in any
column and duplicate rows, and pass extra columns through unchanged, regardless of their names.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    length,
    lit,
    octet_length,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from storecast.llm import mixing, queries
from storecast.llm.decontamination import find_benchmark_overlap
from storecast.llm.frames import select_texts_with_id, settle
from storecast.llm.line_dedup import remove_repeated_chunks
from storecast.llm.near_duplicates import drop_near_duplicates
from storecast.llm.toxicity import train_toxicity
from storecast.runtime import resolve_job_dir
from storecast.session import build_session
from storecast.sources.tables import write_table


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the id and text, and nest the input in a ``row`` struct to avoid name collisions."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def _unwrap_rows(wrapped_df: DataFrame) -> DataFrame:
    """Flatten the ``row`` struct back into top-level columns, using the current text."""
    return wrapped_df.withColumn(
        "row", col("row").withField("text", col("text"))
    ).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled data in ``sf_dir``.

    Each row is scored independently on its full text. Very long texts are scored in slices, and
    null is treated as empty. A score equal to the threshold counts as toxic. If there are no
    labels, all rows are kept.
    """
    training_docs = queries.read(spark, sf_dir, "documents")
    model = train_toxicity(training_docs, queries.load_training_labels(spark, sf_dir))
    scored_df = model.score(_wrap_rows(docs))
    return _unwrap_rows(scored_df.where(col("score") < queries.TOXICITY_THRESHOLD))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line chunks, keeping the first occurrence, and update ``n_chars`` where changed.

    Documents left blank by deduplication are dropped. Texts that were already null or empty are
    kept, as are rows with a null id. Very long texts are chunked without truncation, and duplicate
    rows get identical results.
    """
    deduped_df = remove_repeated_chunks(_wrap_rows(docs))
    is_modified = col("n_removed_chunks") > 0
    result_df = deduped_df.where(~is_modified | col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        n_chars = when(is_modified, length("text")).otherwise(col("row.n_chars"))
        result_df = result_df.withColumn(
            "row", col("row").withField("n_chars", n_chars)
        )
    return _unwrap_rows(result_df)


def _get_original_texts(docs: DataFrame, original_docs: DataFrame) -> DataFrame:
    """Return the original text of each non-blank document that has had lines removed."""
    line_hashes = transform(split("text", "\n"), lambda line: xxhash64(line))
    current_df = select_texts_with_id(docs).where(col("text").rlike(r"\S"))
    current_df = current_df.select(
        "doc_id", octet_length("text").alias("size"), line_hashes.alias("lines")
    )
    candidates_df = (
        select_texts_with_id(original_docs)
        .join(current_df, "doc_id")
        .where("size < octet_length(text)")
    )
    contains_all_lines = size(array_except("lines", line_hashes)) == 0
    return settle(candidates_df.where(contains_all_lines).select("doc_id", "text"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (5-word shingles, Jaccard >= 0.8).

    Line deduplication reduces a near-duplicate to only the lines that differ, so modified documents
    are compared on both their current text and their original text in ``sf_dir``. Very long texts
    are compared without truncation.

    Blank texts and rows with a null id belong to no group and are kept. For a duplicate id, only
    the row with the greatest text is kept, with ties broken by the greatest JSON serialization.
    """
    original_texts = _get_original_texts(docs, queries.read(spark, sf_dir, "documents"))
    return drop_near_duplicates(docs, versions=original_texts)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or all of a shorter item.

    Each row is checked independently on its full text, regardless of length. Null and empty texts
    are kept.
    """
    flagged_df = find_benchmark_overlap(
        _wrap_rows(docs), queries.read(spark, sf_dir, "benchmark")
    )
    return _unwrap_rows(flagged_df.where(~col("contaminated")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the standard mix, returning one row per draw with its ``epoch`` and ``drawn_for``.

    These two columns overwrite input columns of the same name. A null source is treated as a
    separate source, blank texts are never sampled, very long texts are never truncated, and
    duplicate rows are counted separately.
    """
    wrapped_df = docs.drop("epoch", "drawn_for").select(
        "source", struct("*").alias("row")
    )
    n_words = mixing.word_count("row.text")
    plan = queries.plan_standard_mix(wrapped_df, n_words)
    keys = ("row.doc_id", "row.text")
    sampled_df = mixing.select_documents(
        wrapped_df, plan, array("source"), n_words, keys=keys
    )
    return mixing.explode_draws(sampled_df).select("row.*", "epoch", "drawn_for")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training mix.

    Each stage's output is written as Parquet under the stage name and read back by the next stage.
    ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    job_dir = resolve_job_dir(spark, output_dir, "corpus")
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{job_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(
        build_session(inputs=[arguments.data_dir]),
        arguments.data_dir,
        arguments.output_dir,
    )
