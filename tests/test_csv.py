import csv
import gzip
import json
import random
from datetime import date

import pytest
from pyspark.sql.types import StructType

from storecast import schemas
from storecast.operators.frames import literal_table
from storecast.queries import loading
from storecast.sources.csv_files import NULL_MARKERS, read_csv, write_csv
from storecast.sources.csv_lines import load_lines, parse_lines, read_lines
from tests.samples import create_dataframe

VALID_LINE = "7,5,2026-05-01,100,10,1,0,0,1"

# Synthetic, deliberately malformed lines mapped to their expected rejection reasons.
MALFORMED_LINES = {
    None: "empty line",
    "": "empty line",
    "7,5,2026-05-01": "3 fields instead of 9",
    VALID_LINE + ",": "10 fields instead of 9",
    VALID_LINE.replace(",", ";"): "1 fields instead of 9",
    '7,5,2026-05-01,100,10,1,0,"a,1': "misplaced quote",
    '7,5,2026-05-01,100,10,1,0,a"b,1': "misplaced quote",
    '7,5,2026-05-01,100,10,1,0,"a" ,1': "misplaced quote",
    '"' + 'x""' * 50_000: "misplaced quote",
    "7,5,2026-02-30,100,10,1,0,0,1": "unreadable sale_date",
    "7,2147483648,2026-05-01,100,10,1,0,0,1": "unreadable day_of_week",
    "7,5,2026-05-01, 100,10,1,0,0,1": "unreadable sales",
    "7,5,2026-05-01,+100,10,1,0,0,1": "unreadable sales",
    "7,5,2026-05-01,100.00,10,1,0,0,1": "unreadable sales",
    "7,5,2026-05-01,9223372036854775808,10,1,0,0,1": "unreadable sales",
    "7,5,2026-05-01,100,na,1,0,0,1": "unreadable customers",
    VALID_LINE + "\r": "unreadable school_holiday",
    "NA,5,2026-05-01,100,10,1,0,0,1": "missing store_id",
    '7,5,"",100,10,1,0,0,1': "missing sale_date",
}


def create_lines_df(spark, lines):
    records = [
        {
            "line_id": line_no,
            "file_name": "f.csv",
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate(["the header", *lines], start=1)
    ]
    return create_dataframe(spark, records, schemas.CSV_LINES)


def test_rejects_malformed_lines_with_expected_reason(spark):
    parsed_df = parse_lines(create_lines_df(spark, MALFORMED_LINES), schemas.HISTORY)
    rejected_df = parsed_df.where("outcome = 'rejected'").select("line_text", "reason")
    assert dict(rejected_df.collect()) == MALFORMED_LINES


def test_parses_quoted_fields_decimals_and_null_markers(spark):
    lines = ['"7",-0,"2026-05-01",-9223372036854775808,007.0,"NULL",," ""a"", b ",N/A']
    parsed_df = parse_lines(create_lines_df(spark, lines), schemas.HISTORY).where(
        "outcome = 'accepted'"
    )
    assert parsed_df.select(schemas.HISTORY.names).collect() == [
        (7, 0, date(2026, 5, 1), -(2**63), 7, None, None, ' "a", b ', None)
    ]


def test_distance_accepts_decimals_but_not_scientific_notation(spark):
    distances = ["12.345", "-3", "1e3", "5.", "Infinity", "1" * 400]
    lines_df = create_lines_df(
        spark, [f"1,a,a,{distance},,,,,," for distance in distances]
    )
    accepted_df = parse_lines(lines_df, schemas.STORES).where("outcome = 'accepted'")
    assert [row.competition_distance for row in accepted_df.collect()] == [12.345, -3.0]


def test_load_counts_every_line_and_overwrites_previous_load(
    spark, set_option, tmp_path
):
    set_option("spark.sql.sources.partitionOverwriteMode", "dynamic")
    path = str(tmp_path / "history")
    first_load = load_lines(
        create_lines_df(spark, [VALID_LINE, VALID_LINE, "7,5"]), schemas.HISTORY, path
    )
    assert first_load.counts == {"accepted": 2, "rejected": 1, "skipped": 1}
    assert (
        json.loads((tmp_path / "history" / "_counts.json").read_text())
        == first_load.counts
    )
    assert first_load.quarantine.collect() == [
        (4, "f.csv", 4, "2 fields instead of 9", "7,5")
    ]

    second_load = load_lines(
        create_lines_df(spark, [VALID_LINE]), schemas.HISTORY, path
    )
    assert (second_load.rows.count(), second_load.quarantine.count()) == (1, 0)


def test_quarantine_contains_exactly_the_rejected_lines(spark, untidy, untidy_dir):
    quarantine_df = loading.csv_quarantine(spark, untidy_dir).where(
        "table_name = 'history_csv'"
    )
    rejected_ids = [row.line_id for row in quarantine_df.collect()]
    accepted_ids = [
        row.line_id for row in loading.load_history_csv(spark, untidy_dir).collect()
    ]
    data_line_ids = [
        line["line_id"] for line in untidy["history_csv"] if line["line_no"] > 1
    ]
    assert rejected_ids and sorted(rejected_ids + accepted_ids) == data_line_ids


def test_line_numbers_are_correct_across_splits_and_compressed_files(
    spark, set_option, tmp_path
):
    set_option("spark.sql.files.maxPartitionBytes", "700")
    set_option("spark.sql.files.openCostInBytes", "1")
    lines_by_file = {
        name: [f"{name} {n}" for n in range(1, size)]
        for name, size in [("a", 400), ("b", 9)]
    }
    for name, lines in lines_by_file.items():
        (tmp_path / f"{name}.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"c 1\nc 2\n"))

    rows = read_lines(spark, str(tmp_path)).collect()
    assert len(rows) == len({row.line_id for row in rows}) == 399 + 8 + 2
    for row in rows:
        assert row.line_text == f"{row.file_name.rsplit('/')[-1][0]} {row.line_no}"


@pytest.fixture(scope="module")
def awkward_texts():
    rng = random.Random(3)
    tokens = [*"\",\n\r \t\\#'a;", "\r\n", '""', *"é\U0001f600\ufeff\x00\x1a\x85"]
    random_strings = [
        "".join(rng.choices(tokens, k=rng.randrange(1, 6))) for _ in range(3000)
    ]
    return [None, *NULL_MARKERS, "0", "x" * 100_000, *tokens, *random_strings]


@pytest.mark.parametrize("missing", [(), NULL_MARKERS])
def test_csv_roundtrip_preserves_arbitrary_strings(
    spark, tmp_path, awkward_texts, missing
):
    rows = [(text, i, text, text) for i, text in enumerate(awkward_texts)]
    df = literal_table(spark, rows, "first string, n int, middle string, last string")
    write_csv(df, str(tmp_path / "out"))
    actual = (
        read_csv(spark, str(tmp_path / "out"), df.schema, missing)
        .orderBy("n")
        .collect()
    )
    expected = [
        tuple(None if value in missing else value for value in row) for row in rows
    ]
    assert [tuple(row) for row in actual] == expected


def test_writes_standard_csv_with_header(spark, tmp_path):
    df = literal_table(
        spark, [('a,"b"', float("nan"), 1e10)], "t string, x double, y double"
    )
    write_csv(df.coalesce(1), str(tmp_path / "out"))
    (part_file,) = (tmp_path / "out").glob("*.csv")
    with part_file.open(newline="") as file:
        assert list(csv.reader(file)) == [["t", "x", "y"], ['a,"b"', "", "1.0E10"]]


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "f.csv").write_text(
        "Id,Size,Day,Code,Blank\n1,2.5,2024-01-31,0,\nNA,3,N/A,a,NA\n"
    )
    df = read_csv(spark, str(tmp_path / "f.csv"))
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "date",
        "string",
        "string",
    ]
    assert df.collect() == [
        (1, 2.5, date(2024, 1, 31), "0", None),
        (None, 3.0, None, "a", None),
    ]


def test_read_fails_on_type_mismatch(spark, tmp_path):
    (tmp_path / "f.csv").write_text("n\n1\ntwo\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv(spark, str(tmp_path / "f.csv"), StructType.fromDDL("n int")).collect()


def test_large_history_is_written_with_gzip_compression(
    spark, untidy_dir, tmp_path, monkeypatch
):
    uncompressed_rows = loading.merged_csv_roundtrip(
        spark, untidy_dir, str(tmp_path)
    ).collect()
    monkeypatch.setattr("storecast.sources.csv_files.MAX_PLAIN_ROWS", 10)
    compressed_rows = loading.merged_csv_roundtrip(
        spark, untidy_dir, str(tmp_path)
    ).collect()
    assert sorted(map(repr, compressed_rows)) == sorted(map(repr, uncompressed_rows))
    header_prefixes = {
        gzip.decompress(part_file.read_bytes())[:9]
        for part_file in tmp_path.glob("*/part-*")
    }
    assert header_prefixes == {b"store_id,"}
