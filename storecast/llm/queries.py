"""Predefined corpus queries over a data directory that stores each table as ``<name>.parquet``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    broadcast,
    col,
    expr,
    sha2,
)

from storecast.llm import mixing, simhash, text_measures
from storecast.llm.decontamination import find_benchmark_overlap
from storecast.llm.frames import settle
from storecast.llm.html_text import extract_text
from storecast.llm.lexical_search import search
from storecast.llm.line_dedup import remove_repeated_chunks
from storecast.llm.near_duplicates import NearDuplicateSettings, find_duplicate_groups
from storecast.llm.passage_dedup import remove_repeated_passages
from storecast.llm.periodic_runs import collapse_runs
from storecast.llm.quality import train_quality
from storecast.llm.quality_rules import RuleCascade
from storecast.llm.token_counts import Vocabulary, count_tokens
from storecast.llm.toxicity import train_toxicity
from storecast.llm.training import is_held_out
from storecast.sources.tables import table_path

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE_OF_CORPUS = 1.5
MAX_EPOCHS = 2
VOCABULARY_FILE = "piece_bpe_32k.model"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training labels, excluding the 20% holdout set."""
    return read(spark, data_dir, "labels").where(~is_held_out())


def plan_standard_mix(docs: DataFrame, size_col: Column) -> mixing.MixPlan:
    """Plan a mix of 150% of the corpus, cycling weights 5, 2, 1 over the sources in name order."""
    pattern_sizes = mixing.pattern_sizes(docs, array("source"), size_col)
    weights = dict(
        zip(mixing.count_tokens_by_source(pattern_sizes), cycle(SOURCE_WEIGHTS))
    )
    budget = MIX_SHARE_OF_CORPUS * sum(pattern_sizes.values())
    return mixing.plan_mix(pattern_sizes, weights, budget, MAX_EPOCHS)


def _apply_threshold(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and formatted visible text of each web page."""
    return extract_text(read(spark, data_dir, "pages")).select(
        "page_id", "url", "title", "text"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix takes per document, with its source's target."""
    docs = read(spark, data_dir, "documents")
    doc_sizes_df = settle(
        docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    )
    plan = plan_standard_mix(doc_sizes_df, col("size"))
    source_sizes = mixing.count_tokens_by_source(plan.pattern_sizes)
    source_columns = {
        "name": pa.array(source_sizes.keys(), pa.string()),
        "source_size": pa.array(source_sizes.values(), pa.int64()),
        "target": pa.array(
            [plan.targets[source] for source in source_sizes], pa.float64()
        ),
    }
    # Safe to broadcast: the plan's pattern limit bounds the size of this table.
    sources_df = broadcast(spark.createDataFrame(pa.table(source_columns)))
    selected_df = mixing.select_documents(
        doc_sizes_df, plan, array("source"), col("size")
    )
    return selected_df.join(sources_df, col("source").eqNullSafe(col("name"))).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        array_size("draws").alias("copies"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash and count the other documents within Hamming distance 3."""
    fingerprints_df = simhash.compute_fingerprints(read(spark, data_dir, "documents"))
    return simhash.with_neighbours(settle(fingerprints_df))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    deduplicated_df = remove_repeated_passages(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated_df.withColumn("has_repeats", col("n_removed_words") > 0)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = train_quality(docs, load_training_labels(spark, data_dir))
    return _apply_threshold(model.score(docs), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = train_toxicity(docs, load_training_labels(spark, data_dir))
    return _apply_threshold(model.score(docs), TOXICITY_THRESHOLD)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group (3-word shingles, Jaccard >= 0.85)."""
    settings = NearDuplicateSettings(shingle_words=3, threshold=0.85)
    return find_duplicate_groups(read(spark, data_dir, "documents"), settings)


def repeated_line_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chunks of lines that already appear earlier in the corpus."""
    return remove_repeated_chunks(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
  SELECT 'document' AS kind, doc_id AS id, text FROM documents
  UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS (
  SELECT kind, id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM texts
), windows AS (
  SELECT CAST(id AS VARCHAR) AS item, least(len(words), 10) AS width,
    unnest([array_to_string(words[i:i + 9], ' ')
            FOR i IN range(1, greatest(len(words) - 9, 1) + 1)]) AS phrase
  FROM split WHERE kind = 'item' AND len(words) > 0
), phrases AS (
  SELECT id, unnest(range(1, len(words) - width + 2)) AS place,
    unnest([array_to_string(words[i:i + width - 1], ' ')
            FOR i IN range(1, len(words) - width + 2)]) AS phrase
  FROM split, (SELECT DISTINCT width FROM windows) WHERE kind = 'document'
), hits AS (
  SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    string_agg(DISTINCT item, ',' ORDER BY item) AS items
  FROM (SELECT id, item, unnest(range(place, place + width)) AS word
        FROM phrases JOIN windows USING (phrase))
  GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
  coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
  n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE kind = 'document'
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return find_benchmark_overlap(docs, read(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        array_size("hit_items").cast("bigint").alias("n_items"),
        sha2(array_join("hit_items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_counts(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Count the tokens in each document. Defaults to the vocabulary in ``TOKENIZER_DIR``."""
    if not (model_file or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"Give a model_file, or a TOKENIZER_DIR that holds {VOCABULARY_FILE}"
        )
    model_file = model_file or os.path.join(
        os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    counts_df = count_tokens(read(spark, data_dir, "documents"), Vocabulary(model_file))
    return counts_df.select("doc_id", "n_tokens", "n_unigram_tokens", "log_likelihood")


def collapsed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each periodic run of 12 or more words in a document to a single period."""
    return collapse_runs(read(spark, data_dir, "documents").select("doc_id", "text"))


RULE_VERDICTS_SQL = rf"""
WITH split AS (
  SELECT doc_id, body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
    [line FOR line IN string_split(body, chr(10))
     IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
  FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
), placed AS (
  SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
  SELECT doc_id, place, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS three
  FROM placed WINDOW own AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
  SELECT doc_id, count(DISTINCT covered) AS repeated
  FROM (SELECT doc_id, unnest(range(place, place + 3)) AS covered
        FROM (FROM windows QUALIFY count(three) OVER (PARTITION BY doc_id, three) > 1))
  GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
  length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
  len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
  len(lines) - len(list_distinct(lines)) AS n_dup_lines,
  coalesce(repeated, 0) AS n_repeat_words,
  n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
  NOT base_failed AND n_words <= 100000
    AND word_chars BETWEEN 3 * n_words AND 10 * n_words
    AND 10 * n_symbols <= n_words
    AND 10 * len([1 FOR word IN words IF regexp_matches(word, '[A-Za-z]|[^\x00-\x7F]')])
        >= 8 * n_words
    AND 10 * len([1 FOR line IN lines IF regexp_matches(line, '{text_measures.BULLET_LINE}')])
        <= 9 * len(lines)
    AND 10 * len([1 FOR line IN lines IF regexp_matches(line, '{text_measures.ELLIPSIS_LINE}')])
        <= 3 * len(lines)
    AND 10 * n_dup_lines <= 3 * len(lines) AS kept
FROM split LEFT JOIN repeats USING (doc_id)
"""


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the standard quality rules, along with its main measures.

    ``base_failed`` flags documents that are too short or consist mostly of repeated trigrams.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    measures = (
        text_measures.n_words,
        text_measures.word_chars,
        text_measures.n_symbols,
        text_measures.n_dup_lines,
        text_measures.n_repeat_words,
    )
    evaluated_df = RuleCascade.plan(docs, reported=measures).apply(docs)
    base_failed = expr("n_words < 50 OR 2 * n_repeat_words > n_words").alias(
        "base_failed"
    )
    return evaluated_df.select(
        "doc_id", *(measure.name for measure in measures), base_failed, "kept"
    )


BENCHMARK_SEARCH_SQL = r"""
WITH terms AS (
  SELECT is_item, id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), postings AS (
  SELECT id AS doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY id) AS n,
    count(*) OVER (PARTITION BY term) AS df
  FROM terms WHERE NOT is_item GROUP BY id, term
), corpus AS (
  SELECT count(DISTINCT doc_id) AS all_documents, sum(tf) AS all_terms FROM postings
), gains AS MATERIALIZED (
  SELECT doc_id, term, CAST(floor(1000 * ln((2 * all_documents + 2) / (2 * df + 1))) AS BIGINT)
    * CAST(1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * all_documents // all_terms))
           AS BIGINT) AS gain
  FROM postings, corpus
), scores AS (
  SELECT item_id, doc_id, CAST(sum(gain) AS BIGINT) AS score
  FROM gains JOIN (SELECT DISTINCT id AS item_id, term FROM terms WHERE is_item) USING (term)
  GROUP BY item_id, doc_id HAVING score > 0
)
SELECT item_id,
  CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank,
  doc_id, score
FROM scores QUALIFY rank <= 10
"""


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents for each benchmark item, ranked by BM25."""
    return search(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
