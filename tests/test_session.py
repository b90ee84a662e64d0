from probeloom.session import start_session
from tests.support import override_spark_conf

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
FORCE_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"


def test_listing_parallelism_is_limited_unless_configured(spark):
    with override_spark_conf(
        spark, {LISTING_PARALLELISM_KEY: 7, FORCE_SKEW_JOIN_KEY: False}
    ):
        assert start_session("test").conf.get(LISTING_PARALLELISM_KEY) == "7"
        spark.conf.unset(LISTING_PARALLELISM_KEY)
        expected = max(64, spark.sparkContext.defaultParallelism)
        assert int(start_session("test").conf.get(LISTING_PARALLELISM_KEY)) == expected
