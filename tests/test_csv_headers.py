"""CSV header tests using synthetic files, some with deliberately malformed lines and headers."""

from itertools import permutations

import pytest

from storecast import cli, schemas
from storecast.sources import csv_headers
from storecast.sources.csv_headers import validate_headers, load_inferred
from tests.samples import create_dataframe


def create_lines_df(spark, **files):
    records = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return create_dataframe(
        spark,
        [record | {"line_id": n} for n, record in enumerate(records)],
        schemas.CSV_LINES,
    )


def test_matches_columns_by_name_and_quarantines_invalid_lines_with_reason(
    spark, tmp_path
):
    lines_df = create_lines_df(
        spark,
        first=[
            '\ufeff"Id",Price',
            "1,2.5",
            'Id,"Price"',
            "",
            None,
            "3",
            '4,5"',
            '"+2",NA',
        ],
        second=['Price,"a ""b""",Id,id', '1e2,"x,""y""",-3,N/A'],
        bare=["Unused"],
        twice=["Id,Id", "7,7"],
        gap=["Id,NA", "7,7"],
        blank=[None, "7"],
    )
    result = load_inferred(lines_df, str(tmp_path))
    assert sorted(result.columns.collect()) == [
        ("Id", "bigint", 3, 3, 3, 0),
        ("Price", "double", 3, 2, 2, 51.25),
        ("Unused", "double", 3, 0, 0, None),
        ('a "b"', "string", 3, 1, 0, None),
        ("id", "double", 3, 0, 0, None),
    ]
    stored_df = spark.read.parquet(f"{tmp_path}/rows")
    assert stored_df.columns == ["Id", "Price", "Unused", 'a "b"', "id_", "line_id"]
    assert sorted(stored_df.collect()) == [
        (-3, 100, None, 'x,"y"', None, 9),
        (1, 2.5, None, None, None, 1),
        (2, None, None, None, None, 7),
    ]
    assert [row.reason for row in sorted(result.quarantine.collect())] == [
        "repeated header",
        *["empty line"] * 2,
        "1 fields instead of 2",
        "misplaced quote",
        *["file without a readable header"] * 6,
    ]


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_files_with_the_same_header_share_a_layout(
    spark, tmp_path, set_option, threshold
):
    set_option("spark.sql.autoBroadcastJoinThreshold", threshold)
    headers = list(permutations("abcd", 3))
    exports = {
        f"file{i}": [",".join(header), ",".join(str(ord(name)) for name in header)]
        for i, header in enumerate(headers * 5)
    }
    result = load_inferred(
        create_lines_df(spark, **exports, other=['\ufeffa,"b",c', "1"]), str(tmp_path)
    )
    layouts = {row.header: row[1:] for row in result.layouts.collect()}
    assert layouts.pop('"a","b","c"') == (6, 5, 1)
    assert list(layouts.values()) == [(5, 5, 0)] * (len(headers) - 1)
    assert result.columns.collect() == [
        (name, "bigint", 120, 90, 90, ord(name)) for name in "abcd"
    ]


def test_load_avoids_per_row_header_arrays_and_explode(
    spark, tmp_path, monkeypatch, capsys
):
    captured_dtypes = []
    original_summarize = csv_headers.summarize_columns

    def summarize_spy(df, *args):
        captured_dtypes.extend(dtype for _, dtype in df.dtypes)
        df.explain()
        return original_summarize(df, *args)

    monkeypatch.setattr(csv_headers, "summarize_columns", summarize_spy)
    load_inferred(create_lines_df(spark, file=["a,b", "1,2"]), str(tmp_path))
    assert set(captured_dtypes) == {"bigint", "string", "double"}
    assert "Generate" not in capsys.readouterr().out


def test_single_value_can_widen_inferred_column_type(spark, tmp_path):
    expected_types = {
        str(2**63 - 1): "bigint",
        str(2**63): "double",
        "1.0": "double",
        "1E+2": "double",
    }
    expected_types |= dict.fromkeys(
        ["1e999", " 1", "1d", "٣", "Infinity", "2024-01-01"], "string"
    )
    header = ",".join(f"c{n}" for n in range(10))
    values = ",".join(expected_types)
    result = load_inferred(
        create_lines_df(spark, file=[header, "1," * 9 + "1", values]), str(tmp_path)
    )
    assert [dtype for _, dtype in result.rows.dtypes[:-1]] == list(
        expected_types.values()
    )


def test_header_validation_accepts_schema_and_export_column_names(spark):
    export_header = '\ufeff"Store",DayOfWeek,Date,Sales,Customers,Open,Promo,StateHoliday,SchoolHoliday'
    lines_df = create_lines_df(
        spark, theirs=[export_header], ours=[",".join(schemas.HISTORY.names)]
    )
    validate_headers(lines_df, schemas.HISTORY)


def test_cli_sequence_rejects_swapped_columns_but_load_matches_by_name(spark, tmp_path):
    header = ",".join(schemas.HISTORY.names).replace(
        "sales,customers", "customers,sales"
    )
    path = tmp_path / "swapped.csv"
    output_dir = tmp_path / "output"
    path.write_text(f"{header}\n7,5,2026-05-01,10,900,1,0,0,1\n")
    with pytest.raises(SystemExit, match="swapped.csv begins with .*customers,sales"):
        cli.main(
            ["sequence", "--csv", "--history", str(path), "--output", str(output_dir)]
        )
    assert not output_dir.exists()
    cli.main(["load", "--files", str(path), "--output", str(output_dir)])
    assert spark.read.parquet(f"{output_dir}/rows").select(
        "sales", "customers"
    ).first() == (900, 10)
