"""Standardisation, principal components, k-means and DBSCAN against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from churnwise.operators import clustering as cl
from churnwise.operators.dbscan import dbscan
from churnwise.plans import segments as S

from tests.conftest import folder


def brute_dbscan(points, eps, min_samples):
    """Textbook DBSCAN with the same numbering rules, for checking."""
    keys = [k for k, _, _ in points]
    xy = {k: (x, y) for k, x, y in points}

    def near(a):
        ax, ay = xy[a]
        return [b for b in keys if (xy[b][0] - ax) ** 2 + (xy[b][1] - ay) ** 2 <= eps * eps]

    neighbours = {k: near(k) for k in keys}
    core = {k for k in keys if len(neighbours[k]) >= min_samples}
    label, comps = {}, []
    for k in sorted(core):
        if k in label:
            continue
        stack, comp = [k], []
        label[k] = len(comps)
        while stack:
            a = stack.pop()
            comp.append(a)
            for b in neighbours[a]:
                if b in core and b not in label:
                    label[b] = label[k]
                    stack.append(b)
        comps.append(comp)
    order = sorted(range(len(comps)), key=lambda i: min(comps[i]))
    number = {old: new for new, old in enumerate(order)}
    out = {}
    for k in keys:
        if k in core:
            out[k] = number[label[k]]
        else:
            cands = [number[label[b]] for b in neighbours[k] if b in core]
            out[k] = min(cands) if cands else -1
    return out


def run(spark, points, eps, min_samples):
    df = spark.createDataFrame(points, "msno string, PCA_1 double, PCA_2 double")
    return {r.msno: r.dbscan_cluster for r in dbscan(df, eps, min_samples).collect()}


def test_dbscan_blobs_noise_and_border(spark):
    rnd = random.Random(11)
    pts = []
    for i in range(60):
        pts.append((f"a{i:03d}", rnd.gauss(0, 0.3), rnd.gauss(0, 0.3)))
        pts.append((f"b{i:03d}", rnd.gauss(5, 0.3), rnd.gauss(5, 0.3)))
    pts += [(f"n{i}", rnd.uniform(-10, 15), rnd.uniform(20, 30)) for i in range(10)]
    pts += [("dup1", 0.1, 0.1), ("dup2", 0.1, 0.1), ("mid", 2.5, 2.5)]
    assert run(spark, pts, 0.8, 10) == brute_dbscan(pts, 0.8, 10)


def test_dbscan_chain_across_many_cells(spark):
    pts = [(f"c{i:03d}", i * 0.5, 0.0) for i in range(80)] + [(f"d{i:03d}", i * 0.5, 0.05) for i in range(80)]
    got = run(spark, pts, 0.8, 4)
    assert got == brute_dbscan(pts, 0.8, 4)
    assert set(got.values()) == {0}


def test_dbscan_border_between_two_clusters(spark):
    left = [(f"l{i}", -1.0 + 0.01 * i, 0.0) for i in range(5)]
    right = [(f"r{i}", 1.0 - 0.01 * i, 0.0) for i in range(5)]
    pts = left + right + [("border", 0.0, 0.0)]
    got = run(spark, pts, 1.0, 5)
    assert got == brute_dbscan(pts, 1.0, 5)
    assert got["border"] == min(got["l0"], got["r0"])


def test_dbscan_on_projection_matches_brute_force(spark, data_root):
    d = folder(data_root, "sf0.001")
    plane = S.pca_projection(spark, d).select("msno", "PCA_1", "PCA_2")
    pts = [tuple(r) for r in plane.collect()]
    got = {r.msno: r.dbscan_cluster for r in dbscan(plane, 0.8, 5).collect()}
    assert got == brute_dbscan(pts, 0.8, 5)


def test_standardized_features(spark, data_root):
    d = folder(data_root, "sf0.001")
    long = S.cluster_feature_matrix(spark, d).toPandas()
    assert long.groupby("feature").z.mean().abs().max() < 1e-9
    assert sorted(long.position.unique()) == list(range(21))
    per_user = long.groupby("msno").size()
    assert (per_user == 21).all()


def test_pca_matches_numpy(spark, data_root):
    d = folder(data_root, "sf0.01")
    z = S.standardized_features(spark, d)
    names = cl.z_names()
    mat = np.array([[r[n] for n in names] for r in z.select(*names).collect()])
    vals, vecs = np.linalg.eigh(np.cov(mat, rowvar=False))
    top = np.argsort(vals)[::-1][:2]
    comps, explained = cl.fit_pca(z)
    for j, idx in enumerate(top):
        v = vecs[:, idx]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert np.allclose(comps[j], v, atol=1e-6)
    assert explained == pytest.approx(vals[top].sum() / vals.sum(), rel=1e-6)


def test_kmeans_result_law(spark, data_root):
    d = folder(data_root, "sf0.001")
    z = S.standardized_features(spark, d)
    centroids = cl.fit_kmeans(z, k=3, starts=3)
    assert centroids == sorted(centroids)
    assigned = cl.kmeans_assign(z, centroids).join(z, "msno").toPandas()
    names = cl.z_names()
    for j, c in enumerate(centroids):
        members = assigned[assigned.kmeans_cluster == j]
        if len(members):
            assert np.allclose(members[names].mean().values, c, atol=1e-9)
    for _, row in assigned.iterrows():
        dists = [sum((row[n] - c[i]) ** 2 for i, n in enumerate(names)) for c in centroids]
        assert row.kmeans_cluster == int(np.argmin(dists))


def test_profiles_cover_all_users(spark, data_root):
    d = folder(data_root, "sf0.001")
    users = S.gold(spark, d).count()
    assert S.dbscan_profile(spark, d).toPandas().user_count.sum() == users
    summary = S.analysis_summary(spark, d).first()
    assert summary.users == users and summary.dbscan_points == users and len(summary.features) == 21
    assert summary.kmeans_clusters <= 5 and not math.isnan(summary.explained_variance)


@pytest.mark.parametrize("gap", [0.79, 0.81])
def test_dbscan_dense_cells_near_eps(spark, gap):
    rnd = random.Random(int(gap * 100))
    left = [(f"l{i:03d}", rnd.uniform(-1.0, 0.0), rnd.uniform(0.0, 1.0)) for i in range(150)]
    right = [(f"r{i:03d}", rnd.uniform(gap, gap + 1.0), rnd.uniform(0.0, 1.0)) for i in range(150)]
    left += [("l_edge", 0.0, 0.5)]
    right += [("r_edge", gap, 0.5)]
    pts = left + right
    got = run(spark, pts, 0.8, 5)
    assert got == brute_dbscan(pts, 0.8, 5)
    assert (got["l_edge"] == got["r_edge"]) == (gap <= 0.8)


@pytest.mark.parametrize("seed,min_samples", [(1, 8), (2, 15), (3, 30)])
def test_dbscan_sparse_points_around_dense_cells(spark, seed, min_samples):
    rnd = random.Random(seed)
    blob = [(f"b{i:04d}", rnd.gauss(0, 0.25), rnd.gauss(0, 0.25)) for i in range(400)]
    halo = [(f"h{i:04d}", rnd.uniform(-2.5, 2.5), rnd.uniform(-2.5, 2.5)) for i in range(120)]
    pts = blob + halo
    assert run(spark, pts, 0.5, min_samples) == brute_dbscan(pts, 0.5, min_samples)


def test_kmeans_raises_instead_of_stopping_early(spark):
    names = cl.z_names(["a"])
    rows = spark.createDataFrame([(float(i * i),) for i in range(40)], [names[0]])
    settled = cl.fit_kmeans(rows, k=3, starts=2, features=["a"])
    assert cl.refine_kmeans(rows, settled, ["a"]) == settled
    with pytest.raises(RuntimeError):
        cl.fit_kmeans(rows, k=3, starts=2, features=["a"], max_passes=1)
    with pytest.raises(RuntimeError):
        cl.refine_kmeans(rows, [[0.0], [1.0], [2.0]], ["a"], max_steps=1)
