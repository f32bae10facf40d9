"""Tests for transitive distance clustering across time steps, with dense and sparse points."""

from pyspark.sql import functions as F

from skyledger.operators.proximity import cluster_by_distance
from skyledger.sources import folders
from tests.support import make_df, site


def test_scratch_usage_is_bounded_for_scattered_points(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "scratch_root", lambda _: folder / "scratch")
    num_towns, sites_per_town, num_steps = 500, 10, 4
    spark.range(num_towns * sites_per_town * num_steps).select(
        "id",
        F.expr(f"id % {num_steps}").alias("step"),
        F.expr(
            f"id div {sites_per_town * num_steps} % 25 * 2 + pmod(hash(id), 3000) / 10000"
        ).alias("latitude"),
        F.expr(
            f"id div {sites_per_town * num_steps} div 25 * 2 + pmod(hash(-id, 1), 3000) / 10000"
        ).alias("longitude"),
    ).write.parquet(str(tmp_path / "points"))

    clustered = cluster_by_distance(
        spark.read.parquet(str(tmp_path / "points")), "id", 50, "step"
    )
    assert [size for _, size in clustered.groupBy("group").count().collect()] == [
        sites_per_town * num_steps
    ] * num_towns

    def get_size_bytes(subdir):
        return sum(
            file.stat().st_size for file in (tmp_path / subdir).rglob("*.parquet")
        )

    assert 0 < get_size_bytes("scratch") < 5 * get_size_bytes("points")


def test_dense_cluster_connects_sparse_points_in_adjacent_steps(spark):
    dense = [(5, site(10, 20 + n / 1e6)) for n in range(100)]
    linked = [(4, site(10.44, 20)), (5, site(10, 20.44)), (6, site(9.56, 20))]
    isolated = [(5, site(10, 19.53)), (3, site(9.9, 20)), (7, site(10.1, 20))]
    rows = [
        {"localisation_id": 10 * n + step, **coords}
        for n, (step, coords) in enumerate(dense + linked + isolated)
    ]
    points = make_df(spark, "dim_localisation", rows).selectExpr(
        "localisation_id AS id", "latitude", "longitude"
    )

    clustered = cluster_by_distance(
        points.withColumn("step", F.col("id") % 10), "id", 50, "step"
    )
    cluster_sizes = (
        clustered.groupBy("group")
        .agg(F.expr("min(id) div 10"), F.count("*"))
        .drop("group")
    )
    assert sorted(cluster_sizes.collect()) == [(0, 103), (103, 1), (104, 1), (105, 1)]
