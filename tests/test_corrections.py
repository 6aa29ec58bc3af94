from collections import Counter
from datetime import date, timedelta

import pytest

from storecast.operators.corrections import apply_reports
from storecast.operators.frames import literal_table

DAILY_SALES_SCHEMA = "store_id bigint, sale_date date, sales bigint"


@pytest.mark.parametrize(("threshold", "shuffles"), [("200", 1), ("-1", 3)])
def test_upserts_reports_without_shuffling_history_when_bitmaps_fit_broadcast(
    spark, set_option, capsys, threshold, shuffles
):
    set_option("spark.sql.autoBroadcastJoinThreshold", threshold)
    dates = [date(1970, 1, 1) + timedelta(offset) for offset in range(-130, 130)]
    keys = [(store, day) for store in (1, 2) for day in dates]
    null_keys = [(1, None), (None, None)]
    reported_keys = keys[::3] + null_keys
    history_df = literal_table(
        spark, [(*key, 1) for key in (keys + null_keys) * 2], DAILY_SALES_SCHEMA
    )
    rows = [(*key, 2, report_id, 0) for report_id, key in enumerate(reported_keys)]
    reports_df = literal_table(
        spark, rows, f"{DAILY_SALES_SCHEMA}, report_id bigint, received_at bigint"
    )

    corrected_df = apply_reports(history_df, reports_df).select(history_df.columns)
    corrected_df.explain()
    assert capsys.readouterr().out.count(" Exchange ") == shuffles
    unchanged_rows = [(*key, 1) for key in keys + null_keys if key not in keys[::3]]
    assert Counter(corrected_df.collect()) == Counter(
        unchanged_rows * 2 + [(*key, 2) for key in reported_keys]
    )
