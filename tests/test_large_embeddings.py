"""Embedding a large graph keeps random walks off the driver and cleans up old shuffle files."""

from emberkit.runtime import enable_shuffle_cleanup

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(
    spark, settings
):
    settings(SHUFFLE_CLEANUP_CONF, "false")
    first = enable_shuffle_cleanup(spark)
    second = enable_shuffle_cleanup(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "false"
