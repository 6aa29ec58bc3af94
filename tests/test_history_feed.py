from storecast.operators.series import WINDOW_LENGTH
from storecast.streaming import history_feed
from tests.samples import create_history_df


def test_large_backlog_is_pruned_to_dates_needed_for_latest_window(spark, tmp_path):
    sparse_sales = [day if day % 9 == 0 else None for day in range(900)]
    sales_by_store = {1: list(range(900)), 2: sparse_sales, 3: [5, 6]}
    history_df = create_history_df(spark, sales_by_store)
    batch_df = history_df.union(history_df).dropna(subset="sales")
    retained_count = (
        history_feed._prune_old_date_blocks(batch_df).where("store_id = 1").count()
    )
    assert 2 * WINDOW_LENGTH <= retained_count < 2 * (WINDOW_LENGTH + 64)

    job = history_feed.LatestWindows(spark, str(tmp_path))
    job.apply(batch_df, 0)
    assert dict(job.read().select("store_id", "past_values").collect()) == {
        store_id: [value for value in store_sales if value is not None][-WINDOW_LENGTH:]
        for store_id, store_sales in sales_by_store.items()
    }
