import random
from collections import defaultdict
from datetime import date, timedelta

from storecast.operators.frames import literal_table
from storecast.operators.holidays import HOLIDAY_CODES, holiday_flags


def test_lead_and_lag_flags_span_date_blocks_without_shuffling_by_date(spark, capsys):
    rng = random.Random(1)
    codes_by_store = defaultdict(lambda: defaultdict(set))
    rows = [
        (store_id, date(1970, 1, 1) + timedelta(rng.randint(-200, 200)), code)
        for store_id, count in enumerate([1, 4, 30, 900])
        for code in rng.choices([*HOLIDAY_CODES, "0", "A", None], k=count)
    ]
    for store_id, day, code in rows:
        codes_by_store[store_id][day].add(code)
    expected = []
    for store_id, codes_by_date in codes_by_store.items():
        padded_codes = [
            set(),
            *(codes_by_date[day] for day in sorted(codes_by_date)),
            set(),
        ]
        for i, day in enumerate(sorted(codes_by_date), start=1):
            flags = (
                code in padded_codes[i + offset]
                for code in HOLIDAY_CODES
                for offset in (1, 0, -1)
            )
            expected.append((store_id, day, *flags))

    history_df = literal_table(
        spark, rows, "store_id bigint, sale_date date, state_holiday string"
    )
    holiday_flags(history_df).explain()
    shuffles = [
        line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
    ]
    assert shuffles and not any("sale_date" in line for line in shuffles)
    assert sorted(holiday_flags(history_df).collect()) == expected
