from storecast.plans import reporting
from tests.samples import create_history_df


def test_store_days_are_persisted_to_disk_and_unpersisted_on_exit(spark, capsys):
    with reporting._reports_by_store_day(
        create_history_df(spark, {1: [100, 150]})
    ) as builders:
        growth_df = builders["growth_rate"]()
        growth_df.explain()
        assert "StorageLevel(disk, 1 replicas)" in capsys.readouterr().out
        assert [row.sales_change for row in sorted(growth_df.collect())] == [None, 50]
    builders["growth_rate"]().explain()
    assert "InMemoryRelation" not in capsys.readouterr().out
