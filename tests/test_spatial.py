"""Validate the spatial operators against a brute-force distance matrix."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.lake.neighbours import find_spatial_outliers
from skyledger.operators.components import connected_components
from skyledger.operators.nearest import nearest_neighbours
from skyledger.operators.proximity import Neighbourhoods, cluster_by_distance
from tests.support import make_df, make_reading, site

# Latitude, longitude, spread in degrees and size of each cluster: a dense cluster, its surrounding area,
# the antimeridian, the North Pole and a sparse, widely scattered set.
CLUSTERS = [
    (48, 2, 0.01, 200),
    (48, 2, 0.7, 200),
    (-20, 180, 0.5, 80),
    (89.8, 0, 0.2, 40),
    (0, 0, 80, 80),
]


@pytest.fixture(scope="module")
def places():
    rng = np.random.default_rng(5)
    coords = np.concatenate(
        [
            centre + rng.uniform(-1, 1, (size, 2)) * spread
            for *centre, spread, size in CLUSTERS
        ]
    )
    coords[:, 1] = (
        np.where(coords[:, 0] > 89, 900, 1) * coords[:, 1] + 180
    ) % 360 - 180
    return coords.round(8)


@pytest.fixture(scope="module")
def sites(strained_spark, places):
    return make_sites_df(strained_spark, places)


@pytest.fixture(scope="module")
def neighbourhoods(sites):
    return Neighbourhoods(sites, 50)


def make_sites_df(spark, places):
    rows = [
        {"localisation_id": site_id, **site(*point)}
        for site_id, point in enumerate(places)
    ]
    return make_df(spark, "dim_localisation", rows).selectExpr(
        "localisation_id AS id", "latitude", "longitude"
    )


def compute_distance_matrix(places):
    latitude, longitude = np.radians(places).T
    hav_lat, hav_lon = (
        np.sin((angle[:, None] - angle) / 2) ** 2 for angle in (latitude, longitude)
    )
    return (
        2
        * 6371
        * np.arcsin(
            np.sqrt(hav_lat + np.outer(np.cos(latitude), np.cos(latitude)) * hav_lon)
        )
    )


def partition(labels: dict) -> set[frozenset]:
    return {
        frozenset(node for node in labels if labels[node] == label)
        for label in set(labels.values())
    }


def test_pairs_returns_exactly_the_neighbours_within_radius(
    sites, places, neighbourhoods
):
    pairs_df = neighbourhoods.pairs(sites.filter("id % 5 = 0"), sites, on=[]).select(
        "id", "near.id"
    )
    expected = [
        (a, b)
        for a, b in np.argwhere(compute_distance_matrix(places) <= 50)
        if a % 5 == 0 and a != b
    ]
    assert sorted(pairs_df.collect()) == expected


def test_neighbourhood_totals_are_exact_without_enumerating_all_pairs(
    sites, places, neighbourhoods
):
    in_radius = compute_distance_matrix(places) <= 50
    totals_df = neighbourhoods.totals(
        sites, [], {"sites": F.lit(1), "ids": F.col("id")}
    )
    actual_df = totals_df.join(sites, ["latitude", "longitude"]).select(
        "id", "sites", "ids"
    )
    ids = np.arange(len(places))
    assert sorted(actual_df.collect()) == [
        *zip(ids, in_radius.sum(axis=1), in_radius @ ids)
    ]
    assert neighbourhoods._links.count() < in_radius.sum() / 2


def test_medians_from_per_cell_counts_are_exact(spark, places):
    temperatures = (
        np.random.default_rng(2)
        .normal(0, 9, len(places))
        .round(1)
        .astype("f4")
        .astype(float)
    )
    rows = [
        make_reading(i, **site(*point), temperature=temperatures[i])
        for i, point in enumerate(places)
    ]
    expected = []
    for site_temp, in_radius in zip(
        temperatures,
        (compute_distance_matrix(places) <= 50) & ~np.eye(len(places), dtype=bool),
    ):
        if (
            in_radius.sum() >= 3
            and abs(site_temp - np.median(temperatures[in_radius])) > 8
        ):
            expected.append(
                (site_temp, np.median(temperatures[in_radius]), in_radius.sum())
            )
    outliers_df = find_spatial_outliers(
        make_df(spark, "lake_readings", rows), most_listed=30
    )
    assert sorted(
        outliers_df.select(
            "site_temperature", "neighbour_median", "neighbours"
        ).collect()
    ) == sorted(expected)


def test_link_count_grows_subquadratically_with_site_count(spark):
    def count_links(num_sites):
        coords = np.random.default_rng(num_sites).uniform(0, 0.5, (num_sites, 2))
        return Neighbourhoods(make_sites_df(spark, coords), 50)._links.count()

    assert count_links(8000) <= 8 * count_links(2000) < 8000**2 / 20


def test_single_pair_within_radius_merges_dense_clusters(spark):
    base_cluster = np.random.default_rng(1).uniform(0, 0.004, (300, 2))
    degrees_per_km = 180 / np.pi / 6371
    east_cluster = base_cluster + [0, degrees_per_km + 1e-6]
    west_cluster = base_cluster * [1, -1]

    def count_clusters(offset):
        coords = np.concatenate(
            [east_cluster, west_cluster, [[0, 0], [0, degrees_per_km + offset]]]
        )
        return (
            cluster_by_distance(make_sites_df(spark, coords), "id", 1)
            .select("group")
            .distinct()
            .count()
        )

    assert (count_clusters(-1e-7), count_clusters(1e-7)) == (1, 2)


def test_clustering_links_points_with_equal_or_consecutive_steps(sites, places):
    steps = np.arange(len(places)) ** 2 % 7
    adjacency = (compute_distance_matrix(places) <= 12) & (
        abs(steps[:, None] - steps) <= 1
    )
    labels = np.arange(len(places))
    for _ in places:
        labels = np.where(adjacency, labels, len(places)).min(axis=1)

    clustered_df = cluster_by_distance(
        sites.withColumn("step", F.expr("id * id % 7")), "id", 12, "step"
    )
    assert partition(dict(clustered_df.select("id", "group").collect())) == partition(
        dict(enumerate(labels))
    )


@pytest.mark.parametrize(
    "chosen", [[*range(600), *[7] * 6], [0, 599], [3]], ids=["with twins", "two", "one"]
)
def test_finds_nearest_neighbours_at_any_distance(strained_spark, places, chosen):
    distances_m = np.round(compute_distance_matrix(places[chosen]) * 1000)
    expected = [
        (a, rank, b)
        for a, row in enumerate(distances_m)
        for rank, b in enumerate(
            [b for b in np.argsort(row, kind="stable") if b != a][:3], start=1
        )
    ]
    actual_df = nearest_neighbours(
        make_sites_df(strained_spark, places[chosen]), "id", 3
    )
    assert sorted(actual_df.drop("distance_km").collect()) == expected


def test_connected_components_merge_with_low_edge_limit_per_task(spark):
    chain_edges = [(node, node + 1) for node in range(300)]
    star_edges = [(-1, leaf) for leaf in range(1000, 1300)]
    edges_df = spark.createDataFrame(
        [*chain_edges, *star_edges, (5000, 5000)], "a bigint, b bigint"
    )
    components_df = connected_components(edges_df, edges_at_once=40)
    assert partition(dict(components_df.collect())) == {
        *map(frozenset, [range(301), [-1, *range(1000, 1300)], [5000]])
    }
