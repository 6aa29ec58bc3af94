from contextlib import ExitStack

from storecast.runtime import session_setting


def test_session_setting_is_restored_after_last_overlapping_context_exits(spark):
    config_key = "spark.sql.maxMetadataStringLength"
    original_value = spark.conf.get(config_key)
    with ExitStack() as first_stack, ExitStack() as second_stack:
        for stack in (first_stack, second_stack):
            stack.enter_context(session_setting(spark, config_key, "77"))
        first_stack.close()
        assert spark.conf.get(config_key) == "77"
    assert spark.conf.get(config_key) == original_value
