"""Tests for partitioning neighbourhood aggregations across tasks."""

from pyspark.sql import functions as F

from skyledger.operators.proximity import Neighbourhoods
from tests.support import make_df, site


def test_partition_size_stays_bounded_as_days_increase(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.skyledger.valuesPerTask", "4000")
    site_rows = [site(48, 2 + n / 100) for n in range(10)]
    sites = make_df(session, "dim_localisation", site_rows).select(
        "latitude", "longitude"
    )
    neighbourhoods = Neighbourhoods(sites, 50)

    def get_max_partition_size(num_days):
        site_days = sites.crossJoin(session.range(num_days).toDF("day"))
        totals = neighbourhoods.totals(site_days, ["day"], {"sites": F.lit(1)})
        result = (
            totals.select("sites", F.spark_partition_id().alias("task"))
            .toArrow()
            .to_pandas()
        )
        assert result["sites"].tolist() == [len(site_rows)] * len(site_rows) * num_days
        return result["task"].value_counts().max()

    num_days = 100 * spark.sparkContext.defaultParallelism
    assert get_max_partition_size(6 * num_days) < 2 * get_max_partition_size(num_days)
