"""End-to-end pipeline tests on a synthetic corpus with a fake toxic term and benchmark item."""

import random

import corpus_pipeline
from storecast.llm.near_duplicates import drop_near_duplicates
from storecast.operators.frames import literal_table
from storecast.sources.tables import write_table
from tests.llm.corpus import (
    rows_by_doc_id,
    documents,
    replace_random_words,
    random_words,
    random_text,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rng = random.Random(5)
    texts = {n: random_text(rng, 120) for n in range(240)}
    toxic_ids = set(range(0, 200, 5))
    texts |= {n: f"zorkhead {texts[n]} you zorkhead" for n in toxic_ids}
    boilerplate = "\n".join(random_text(rng, 3) for _ in range(30))
    benchmark_item = random_text(rng, 25)
    texts |= {n: f"{texts[n]}\n{boilerplate}" for n in (201, 202)}
    texts |= {
        203: texts[1],
        204: " ".join(replace_random_words(rng, texts[2].split(), 1)),
    }
    texts[205] += f" {benchmark_item}"
    tables = {
        "documents": (
            [(n, t, "xx", f"s{n % 3}", len(t)) for n, t in texts.items()],
            DOCUMENTS_SCHEMA,
        ),
        "labels": (
            [(n, int(n in toxic_ids)) for n in range(170)],
            "doc_id bigint, toxic int",
        ),
        "benchmark": ([(0, benchmark_item)], "item_id bigint, text string"),
    }
    for name, (rows, schema) in tables.items():
        literal_table(spark, rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    mixture = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()
    non_toxic, line_deduped, doc_deduped, decontaminated = (
        rows_by_doc_id(spark.read.parquet(f"{tmp_path}/out/{name}"))
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert texts.keys() - non_toxic.keys() == toxic_ids
    assert [n for n in non_toxic if non_toxic[n] != line_deduped[n]] == [202]
    assert line_deduped[202].n_chars == len(line_deduped[202].text) < len(texts[202])
    assert line_deduped.keys() - doc_deduped.keys() == {203, 204}
    assert doc_deduped.keys() - decontaminated.keys() == {205}

    def count_words(rows):
        return sum(len(row.text.split()) for row in rows)

    assert all(
        row[:5] == decontaminated[row.doc_id] and row.epoch < 2 for row in mixture
    )
    assert abs(count_words(mixture) - 1.5 * count_words(decontaminated.values())) < 300


def test_drops_near_duplicates_after_line_deduplication(spark, tmp_path):
    """Only 1% of words are edited, so most line chunks in a near-duplicate match the original."""
    rng, texts = random.Random(6), {}
    for original_id in range(200):
        words = random_words(rng, 400)
        for doc_id, doc_words in (
            (original_id, words),
            (1000 + original_id, replace_random_words(rng, words, 4)),
        ):
            texts[doc_id] = "\n".join(
                " ".join(doc_words[i : i + 20]) for i in range(0, 400, 20)
            )
    docs_df = documents(spark, texts)
    data_dir = str(tmp_path)
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    line_deduped_df = write_table(
        corpus_pipeline.cut_repeated_lines(spark, docs_df, data_dir), f"{data_dir}/cut"
    )
    unrelated_df = documents(spark, {1007: "another text under the id of a copy"})
    input_df = line_deduped_df.where("doc_id != 1007").union(unrelated_df)
    deduped_rows = rows_by_doc_id(
        corpus_pipeline.keep_one_of_each_group(spark, input_df, data_dir)
    )
    assert deduped_rows.keys() == {*range(200), 1007}


def test_deduplication_is_deterministic_for_identical_id_and_text(spark):
    rows = [(1, "same", lang, "web", 4) for lang in ("de", "fr", "en")]
    for input_rows in (rows, rows[::-1]):
        assert drop_near_duplicates(
            literal_table(spark, input_rows, DOCUMENTS_SCHEMA)
        ).collect() == [rows[1]]
