"""Laws of the location clustering and the station lookups, checked with numpy."""

import numpy as np
import pytest

from emberlens.functions.geo import EARTH_RADIUS_KM
from emberlens.plans import spatial


def _haversine(lon1, lat1, lon2, lat2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(np.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1.0, np.sqrt(a)))


@pytest.fixture(scope="module")
def fit(spark, sf001):
    centers = spatial.kmeans_centers(spark, sf001).toPandas().sort_values("cluster")
    assigned = spatial.kmeans_assign(spark, sf001).toPandas()
    return centers, assigned


def test_centers_numbered_in_order_and_sizes_sum(spark, sf001, fit):
    centers, assigned = fit
    ccols = ["c" + n[1:] for n in spatial.FEATURE_COLS]
    vecs = [tuple(r) for r in centers[ccols].to_numpy()]
    assert vecs == sorted(vecs)
    assert list(centers.cluster) == list(range(len(centers)))
    n_points = spatial.location_type_matrix(spark, sf001).count()
    assert centers.n_locations.sum() == n_points == len(assigned)


def test_every_point_at_its_nearest_center(fit):
    centers, assigned = fit
    ccols = ["c" + n[1:] for n in spatial.FEATURE_COLS]
    c = centers[ccols].to_numpy()
    x = assigned[spatial.FEATURE_COLS].to_numpy(dtype=float)
    d = np.sqrt(((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2))
    assert (np.argmin(d, axis=1) == assigned.cluster.to_numpy()).all()
    assert np.allclose(d.min(axis=1), assigned.distance.to_numpy())


def test_centers_are_means_of_their_points(fit):
    centers, assigned = fit
    ccols = ["c" + n[1:] for n in spatial.FEATURE_COLS]
    means = assigned.groupby("cluster")[spatial.FEATURE_COLS].mean().sort_index().to_numpy()
    got = centers[ccols].to_numpy()
    assert np.allclose(got, means, rtol=1e-3, atol=1e-3)


def test_equal_count_vectors_share_a_cluster(fit):
    _, assigned = fit
    per_vector = assigned.groupby(spatial.FEATURE_COLS).cluster.nunique()
    assert (per_vector == 1).all()


def test_hotspot_map_table(spark, sf001, fit):
    _, assigned = fit
    hot = spatial.fire_hotspot_clusters(spark, sf001).toPandas()
    assert hot.y.between(37.67, 37.85).all()
    counts = spatial.location_counts(spark, sf001).toPandas()
    merged = hot.merge(counts, on=["x", "y"], suffixes=("", "_all"))
    assert len(merged) == len(hot)
    assert (merged.n_calls == merged.n_calls_all).all()
    assert np.allclose(hot.weight, hot.n_calls / 100)
    same = hot.merge(assigned, on=["x", "y"])
    assert (same.cluster_x == same.cluster_y).all()


def test_station_coverage_is_nearest(spark, sf001):
    cov = spatial.station_coverage(spark, sf001).toPandas()
    st = spark.read.parquet(f"{sf001}/stations.parquet").toPandas().sort_values("station_area")
    d = _haversine(
        cov.x.to_numpy()[:, None], cov.y.to_numpy()[:, None],
        st.station_x.to_numpy()[None, :], st.station_y.to_numpy()[None, :],
    )
    assert (st.station_area.to_numpy()[np.argmin(d, axis=1)] == cov.nearest_station.to_numpy()).all()
    assert np.allclose(d.min(axis=1), cov.distance_km)


def test_station_sites(spark, sf001):
    sites = spatial.station_site_candidates(spark, sf001).toPandas()
    counts = spatial.location_counts(spark, sf001).toPandas().dropna()
    inside = counts[counts.y.between(37.67, 37.85)]
    assert sites.n_calls.sum() == inside.n_calls.sum()
    assert len(sites) <= 5


def test_k_sweep_covers_each_k(spark, sf001):
    sweep = spatial.kmeans_k_sweep(spark, sf001, k_values=range(2, 5)).toPandas()
    assert list(sweep.k) == [2, 3, 4]
    assert (sweep.cost >= 0).all()


def test_area_cluster_mix_adds_up(spark, sf001, fit):
    _, assigned = fit
    mix = spatial.area_cluster_mix(spark, sf001).toPandas()
    counts = spatial.location_counts(spark, sf001).toPandas().dropna(subset=["x", "y"])
    assert mix.n_calls.sum() == counts.n_calls.sum()
    shares = mix.groupby(mix.neighborhood.fillna("<none>")).share.sum()
    assert np.allclose(shares, 1.0)
    assert set(mix.cluster) <= set(assigned.cluster)


def test_fit_ignores_shuffle_settings(spark, sf001):
    from emberlens.ml.clustering import fit_kmeans

    points = spatial.location_type_matrix(spark, sf001).persist()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        fits = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            fits.append(fit_kmeans(points, spatial.FEATURE_COLS, 5, 1, order_cols=["x", "y"]).centers)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        points.unpersist()
    assert np.allclose(np.array(fits[0]), np.array(fits[1]))
