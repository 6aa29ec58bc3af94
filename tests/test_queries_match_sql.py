"""Compare each query that has reference SQL against the result of running that SQL in DuckDB."""

import pytest

from storecast.queries.catalog import discover_queries, get_reference_sql
from tests.compare import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}


@pytest.mark.parametrize("folder", ["untidy_dir", "empty_dir", "supplied_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, data_dir),
        get_reference_sql(QUERIES_WITH_SQL[name]),
        data_dir,
    )


@pytest.mark.parametrize(
    "name",
    [
        "clean_merge_files",
        "feature_table",
        "monthly_by_store_type",
        "upsert_day_reports",
        "incremental_monthly_totals",
        "stream_clean_merge",
    ],
)
def test_query_matches_reference_sql_with_broadcast_disabled(
    spark, set_option, untidy_dir, name
):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, untidy_dir),
        get_reference_sql(QUERIES_WITH_SQL[name]),
        untidy_dir,
    )
