"""Builders for small test tables. All stores, values and data quality issues are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storecast import schemas
from storecast.sources.tables import TABLE_SCHEMAS

Record = dict[str, object]

FIRST_DAY = date(2019, 11, 20)
LAST_DAY = date(2022, 1, 9)
HOT_STORE_ID = 1

_HOLIDAYS = {
    (1, 1): "a",
    (5, 1): "a",
    (2, 2): "a",
    (4, 10): "b",
    (12, 25): "c",
    (12, 26): "c",
}

_STORES = [
    (1, "a", "a", 7585.0, 6, 2020, 1, 53, 2020, "Jan,Apr,Jul,Oct"),
    (2, "b", "basic", float("nan"), 13, 2021, 1, 53, 2021, "Mar,Jun,Sept,Dec"),
    (3, "A", "c", 0.0, 1, 1900, 1, 1, 2020, ' jan, "Feb",Mär\nSep,Nov,Nov'),
    (4, None, None, 75860.0, 3, 2021, 0, None, None, None),
    (5, "d ", "NA", 900000.5, None, 0, None, None, None, "nan"),
    (6, "", "b", 7586.0, 2, 2021, 1, 10, None, ""),
    (7, "a", "c", None, 12, 2019, 1, 30, 2020, "Feb,May,Aug,Nov"),
    (8, "b", "x", 120.0, 4, 12000, 0, None, None, None),
    (50, "c", "a", 3000.0, 7, 2018, 0, None, None, None),
]


def days(start_date: date, count: int) -> list[date]:
    """Return ``count`` consecutive dates beginning at ``start_date``."""
    return [start_date + timedelta(days=offset) for offset in range(count)]


def create_arrow_table(records: Iterable[Record], schema: StructType) -> pa.Table:
    """Create an Arrow table from records, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema.toNullable()))


def create_dataframe(
    spark: SparkSession, records: Iterable[Record], schema: StructType
) -> DataFrame:
    """Create a DataFrame from records, with all columns nullable."""
    return spark.createDataFrame(
        create_arrow_table(records, schema), schema.toNullable()
    )


def make_sales_records(
    values: Iterable, store_id: int = 1, start_date: date = FIRST_DAY
) -> list[Record]:
    """Build sales records for one store on consecutive open days."""
    values = list(values)
    return [
        {"store_id": store_id, "sale_date": day, "sales": value, "is_open": 1}
        for day, value in zip(days(start_date, len(values)), values, strict=True)
    ]


def create_history_df(
    spark: SparkSession, sales_by_store: Mapping[int, Iterable]
) -> DataFrame:
    """Create a history DataFrame from each store's sales series."""
    records = [
        row
        for store_id, values in sales_by_store.items()
        for row in make_sales_records(values, store_id)
    ]
    return create_dataframe(spark, records, schemas.HISTORY)


def write_tables(
    data_dir: Path, tables: Mapping[str, list[Record]], parts: int = 1
) -> str:
    """Write every table as ``parts`` Parquet files; tables not in ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(parts):
            table = create_arrow_table(tables.get(name, [])[part::parts], schema)
            pq.write_table(table, data_dir / f"{name}.parquet" / f"part-{part}.parquet")
    return str(data_dir)


def _generate_sales_record(rng: random.Random, store_id: int, day: date) -> Record:
    holiday = _HOLIDAYS.get((day.month, day.day), "0")
    closed_weekdays = {HOT_STORE_ID: (), 3: (3, 7)}.get(store_id, (7,))
    is_open = int(
        store_id != 6 and holiday == "0" and day.isoweekday() not in closed_weekdays
    )
    promo = day.isocalendar().week % 2
    mean_sales = 3000 + 400 * (store_id % 9) + 1500 * promo + 900 * (day.month == 12)
    sales = is_open * int(rng.gauss(mean_sales, 300))
    row = {
        "store_id": store_id,
        "day_of_week": day.isoweekday(),
        "sale_date": day,
        "sales": sales,
        "customers": sales // 9 + is_open * rng.randrange(40),
        "is_open": is_open,
        "promo": promo,
        "state_holiday": holiday,
        "school_holiday": int(day.month in (7, 8)),
    }
    if rng.random() < 0.06:
        row[rng.choice([field.name for field in schemas.HISTORY if field.nullable])] = (
            None
        )
    if rng.random() < 0.02:
        bad_values = {
            "sales": rng.choice([-5, 16000]),
            "promo": 2,
            "is_open": 2,
            "day_of_week": 0,
        }
        bad_values |= {
            "customers": 9000,
            "state_holiday": rng.choice(["A", " a", "", "NA", "b"]),
        }
        row.update([rng.choice(list(bad_values.items()))])
    return row


def _history(rng: random.Random) -> list[Record]:
    calendar = days(FIRST_DAY, (LAST_DAY - FIRST_DAY).days + 1)
    calendar = [day for day in calendar if (day.year, day.month) != (2020, 9)]
    dates_by_store = {
        HOT_STORE_ID: calendar * 2,
        2: calendar,
        3: [day for day in calendar if rng.random() < 0.9],
        4: calendar[-75:],
        5: calendar[200:201],
        6: calendar[:130],
        7: calendar[100:420],
        99: calendar[-150:],
    }
    rows = [
        _generate_sales_record(rng, store_id, day)
        for store_id, dates in dates_by_store.items()
        for day in dates
    ]
    # Store 99 is missing from the stores table and is the only store with this holiday.
    rows.append(
        _generate_sales_record(rng, 99, date(2021, 10, 3)) | {"state_holiday": "a"}
    )
    rows += rng.sample(rows, 40) + [rows[0]] * 250
    rng.shuffle(rows)
    return rows


def _generate_horizon_records(rng: random.Random) -> list[Record]:
    rows = [
        _generate_sales_record(rng, store_id, day)
        for store_id in (HOT_STORE_ID, HOT_STORE_ID, 2, 3, 5, 6, 8, 99)
        for day in days(LAST_DAY + timedelta(days=1), 42)
    ]
    rows[3]["state_holiday"] = "e"
    return [row | {"row_id": 7 * i} for i, row in enumerate(rows)]


def _generate_day_reports(rng: random.Random) -> list[Record]:
    reports = []
    for report_id in rng.sample(range(5000), 400):
        day = LAST_DAY - timedelta(
            days=rng.randrange(500 if rng.random() < 0.02 else 45)
        )
        received_at = datetime.combine(day + timedelta(days=rng.randrange(3)), time(21))
        record = _generate_sales_record(
            rng, rng.choice([HOT_STORE_ID, HOT_STORE_ID, 2, 3, 8, 99]), day
        )
        if rng.random() < 0.1:
            record["sales"] = None
        reports.append(record | {"report_id": report_id, "received_at": received_at})
    reports += rng.sample(reports, 60)
    rng.shuffle(reports)
    return reports


def _format_csv_field(rng: random.Random, value: object) -> str:
    if value is None:
        return rng.choice(["", "NA", '"N/A"', "nan", "NULL", '""'])
    text = (
        f"{value}.0" if isinstance(value, int) and rng.random() < 0.05 else str(value)
    )
    if rng.random() < 0.2 or "," in text or '"' in text:
        return '"' + text.replace('"', '""') + '"'
    return text


def _corrupt_line(rng: random.Random, line: str) -> str | None:
    """Corrupt a CSV line with a random defect of the kind seen in real exports."""
    pos = rng.randrange(len(line))
    noise = rng.choice(
        ['"', " ", ",", "-", "+", ".", "e3", "٣", "9" * 12, "9" * 22, "\n", "\\"]
    )
    noisy_lines = [line[:pos] + noise + line[pos:]] * 4
    return rng.choice(
        [None, "", line[:pos], line * 400, line.replace(",", ";"), *noisy_lines]
    )


def generate_csv_lines(
    rng: random.Random, rows: list[Record], schema: StructType
) -> list[Record]:
    """Render rows as lines of two CSV files with headers, adding corrupted copies of some lines."""
    lines = []
    for part in (0, 1):
        file_lines = ["\ufeff" + ",".join(schema.names)]
        for row in rows[part::2]:
            file_lines.append(
                ",".join(_format_csv_field(rng, row[name]) for name in schema.names)
            )
            if rng.random() < 0.4:
                file_lines.append(_corrupt_line(rng, file_lines[-1]))
        lines += [
            {"file_name": f"export-{part}.csv", "line_no": line_no, "line_text": text}
            for line_no, text in enumerate([*file_lines, file_lines[0]], start=1)
        ]
    return [line | {"line_id": line_id} for line_id, line in enumerate(lines)]


def generate_dirty_tables() -> dict[str, list[Record]]:
    """Generate tables for a small retail chain, covering edge cases and data quality issues.

    The data is skewed: one store has over a third of the rows. Others start late, stop early, have
    one row, never open, have no history or are missing from the stores table. It also includes
    nulls, duplicates, conflicting records for the same day, invalid codes, outliers, a missing
    month and corrupted CSV lines.
    """
    rng = random.Random(7)
    stores = [dict(zip(schemas.STORES.names, store, strict=True)) for store in _STORES]
    history = _history(rng)
    horizon = _generate_horizon_records(rng)
    return {
        "stores": stores,
        "store_history": history,
        "store_horizon": horizon,
        "day_reports": _generate_day_reports(rng),
        "history_csv": generate_csv_lines(rng, history[:900], schemas.HISTORY),
        "horizon_csv": generate_csv_lines(rng, horizon + horizon[:5], schemas.HORIZON),
        "stores_csv": generate_csv_lines(rng, stores * 3, schemas.STORES),
    }
