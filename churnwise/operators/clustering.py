"""Behaviour clustering: standardised features, principal components and k-means.

The feature statistics are one aggregate; the covariance for PCA and every
k-means step are distributed aggregations. Only model state reaches the driver:
a 21x2 loading matrix and k centroids.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CLUSTER_FEATURES = (
    "days_since_last_transaction",
    "days_until_membership_expire",
    "total_transactions",
    "total_payment",
    "avg_payment_value",
    "avg_plan_days",
    "cancel_rate",
    "promo_ratio",
    "auto_renew_ratio",
    "total_secs_played",
    "avg_secs_played_daily",
    "total_unique_songs",
    "avg_unique_songs_daily",
    "completion_rate",
    "uniqueness_rate",
    "active_days",
    "recent_30_secs",
    "recent_30_active_days",
    "recent_listening_ratio",
    "recent_activity_ratio",
    "registration_age_days",
)
"""Behaviour features used for projection and clustering, in matrix column order."""


def z_names(features: Sequence[str] = CLUSTER_FEATURES) -> list[str]:
    return [f"z_{i}" for i in range(len(features))]


def standardize(df: DataFrame, features: Sequence[str] = CLUSTER_FEATURES, keep: Sequence[str] = ("msno",)) -> DataFrame:
    """Z-scores of ``features`` (NULL as 0) with population deviation; a constant feature gives 0.

    Means and deviations come from one aggregate, read back as a single struct
    scalar subquery that Spark evaluates once.
    """
    present = [f for f in features if f in df.columns]
    values = df.select(*keep, *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in present])
    stats = values.agg(
        F.struct(
            *[F.avg(f).alias(f"m{i}") for i, f in enumerate(present)],
            *[F.stddev_pop(f).alias(f"s{i}") for i, f in enumerate(present)],
        ).alias("s")
    )
    s = stats.select("s").scalar()
    z = []
    for i, f in enumerate(present):
        mean, sd = s.getField(f"m{i}"), s.getField(f"s{i}")
        z.append(F.when(sd > 0, (F.col(f) - mean) / sd).otherwise(F.lit(0.0)).alias(f"z_{i}"))
    return values.select(*keep, *z)


def feature_matrix_long(standardized: DataFrame, features: Sequence[str] = CLUSTER_FEATURES) -> DataFrame:
    """One row per (user, feature): ``msno, feature, position, z``."""
    rows = [
        F.struct(F.lit(f).alias("feature"), F.lit(i).alias("position"), F.col(f"z_{i}").alias("z"))
        for i, f in enumerate(features)
    ]
    return standardized.select("msno", F.inline(F.array(*rows)))


def assemble(standardized: DataFrame, features: Sequence[str] = CLUSTER_FEATURES) -> DataFrame:
    """Adds the ``features`` vector column from the z-score columns."""
    return VectorAssembler(inputCols=z_names(features), outputCol="features").transform(standardized)


def _dot(coefs: Sequence[float], features: Sequence[str]) -> Column:
    expr = F.lit(0.0)
    for i, c in enumerate(coefs):
        if c != 0.0:
            expr = expr + F.col(f"z_{i}") * F.lit(float(c))
    return expr


def fit_pca(standardized: DataFrame, k: int = 2, features: Sequence[str] = CLUSTER_FEATURES) -> tuple[list[list[float]], float]:
    """Top-``k`` unit eigenvectors of the z-scores' covariance, each signed so its largest entry is positive,
    and the share of variance they explain. The covariance is a distributed aggregate (Spark ML PCA)."""
    model = PCA(k=k, inputCol="features").fit(assemble(standardized, features).select("features"))
    pc = model.pc.toArray()
    components = []
    for j in range(k):
        v = [float(x) for x in pc[:, j]]
        big = max(range(len(v)), key=lambda i: abs(v[i]))
        if v[big] < 0:
            v = [-x for x in v]
        components.append(v)
    return components, float(sum(model.explainedVariance.toArray()))


def pca_projection(standardized: DataFrame, k: int = 2, features: Sequence[str] = CLUSTER_FEATURES) -> DataFrame:
    """``msno, PCA_1 .. PCA_k, explained_variance`` per user (a JVM-side linear projection)."""
    components, explained = fit_pca(standardized, k, features)
    cols = [_dot(v, features).alias(f"PCA_{j + 1}") for j, v in enumerate(components)]
    return standardized.select("msno", *cols, F.lit(explained).alias("explained_variance"))


def _distance(centroid: Sequence[float]) -> Column:
    d = F.lit(0.0)
    for i, v in enumerate(centroid):
        diff = F.col(f"z_{i}") - F.lit(float(v))
        d = d + diff * diff
    return d


def with_nearest(df: DataFrame, centroids: Sequence[Sequence[float]], out: str) -> DataFrame:
    """Adds ``out``: the index of the nearest centroid (squared Euclidean), ties to the lower index.

    Distances are projected first, so each is computed once per row.
    """
    names = [f"_d{j}" for j in range(len(centroids))]
    dists = df.select("*", *[_distance(c).alias(n) for c, n in zip(centroids, names)])
    best = F.least(*[F.col(n) for n in names]) if len(names) > 1 else F.col(names[0])
    expr = None
    for j, n in enumerate(names):
        expr = F.when(F.col(n) == best, F.lit(j)) if expr is None else expr.when(F.col(n) == best, F.lit(j))
    return dists.withColumn(out, expr.cast("int")).drop(*names)


def _initial_centroids(standardized: DataFrame, k: int, starts: int, seed: int, names: list[str]) -> list[list[list[float]]]:
    """For each start, the ``k`` distinct points with the smallest seeded hash (one job)."""
    each_start = standardized.select(*names).dropDuplicates(names).select(F.explode(F.sequence(F.lit(0), F.lit(starts - 1))).alias("s"), *names)
    # Spark keeps the first k rows of each start in every task before it shuffles.
    drawn = Window.partitionBy("s").orderBy(F.xxhash64(F.lit(seed), "s", *names), *names)
    first = each_start.withColumn("place", F.row_number().over(drawn)).where(F.col("place") <= k)
    chosen: dict[int, list[list[float]]] = {s: [] for s in range(starts)}
    for row in first.select("s", "place", F.array(*names).alias("z")).orderBy("s", "place").collect():
        chosen[row["s"]].append([float(v) for v in row["z"]])
    for s in range(starts):
        while len(chosen[s]) < k:  # fewer distinct points than clusters
            chosen[s].append(list(chosen[s][-1]))
    return [chosen[s] for s in range(starts)]


LOOSE_POINTS = 20_000
"""Most points per start that one pass singles out because they lie between two centroids."""


def _squared_distances(z: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.maximum((z**2).sum(axis=1)[:, None] - 2.0 * z @ centroids.T + (centroids**2).sum(axis=1), 0.0)


_SORTED_POINTS = "s int, c int, n long, margin double, z array<double>"


def _sort_points(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Each start's points as sums by nearest centroid, but for those that lie about between two centroids.

    While no centroid has moved further than a point's margin (half of what its second nearest centroid is further
    off than its nearest), the point stays where it is. Each task sends the points with the smallest margins one by
    one (``n`` -1), at most a quarter of its points and a bounded number, and adds up the others, whose smallest margin
    it reports.
    """
    starts, k, dims = centroids.shape
    most = max(1, LOOSE_POINTS // points.rdd.getNumPartitions())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, margin = 0, np.full(starts, np.inf)
        count, total = np.zeros((starts, k), np.int64), np.zeros((starts, k, dims))
        loose = [(np.empty((0, dims)), np.empty(0, np.int64), np.empty(0)) for _ in range(starts)]
        for batch in filter(len, batches):
            z = batch.column("z").flatten().to_numpy().reshape(-1, dims)
            seen += len(z)
            for s in range(starts):
                distances = np.sqrt(_squared_distances(z, centroids[s]))
                nearest, two = distances.argmin(axis=1), np.partition(distances, min(1, k - 1), axis=1)
                half = (two[:, 1] - two[:, 0]) / 2 if k > 1 else np.full(len(z), np.inf)
                points, codes, margins = (np.concatenate(x) for x in zip(loose[s], (z, nearest, half)))
                order = np.argsort(margins, kind="stable")
                kept, rest = np.split(order, [min(most, seen // 4)])
                loose[s] = points[kept], codes[kept], margins[kept]
                if len(rest):
                    margin[s] = min(margin[s], margins[rest[0]])
                    count[s] += np.bincount(codes[rest], minlength=k)
                    total[s] += (codes[rest] == np.arange(k)[:, None]).astype(float) @ points[rest]
        for s, (points, codes, _) in enumerate(loose):
            n = np.concatenate([count[s], np.full(len(codes), -1)])
            columns = {
                "s": np.full(len(n), s, np.int32),
                "c": np.concatenate([np.arange(k), codes]).astype(np.int32),
                "n": n,
                "margin": np.full(len(n), margin[s]),
            }
            columns = {name: pa.array(column) for name, column in columns.items()}
            columns["z"] = pa.array(list(np.concatenate([total[s], points])), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_pydict(columns)

    return points.mapInArrow(run, _SORTED_POINTS)


def move_centroids(before: np.ndarray, rows: pd.DataFrame) -> tuple[np.ndarray, bool]:
    """Lloyd steps of one start from its sorted points, for as long as only the loose ones can change their cluster.

    Returns the centroids and whether no point changes its cluster any more. A centroid that loses all members
    keeps its position.
    """
    z, single = np.stack(rows["z"].to_numpy()), (rows["n"] < 0).to_numpy()
    codes, margin = rows["c"].to_numpy(), rows["margin"].min()
    count, total = np.zeros(len(before), np.int64), np.zeros(before.shape)
    np.add.at(count, codes[~single], rows["n"].to_numpy()[~single])
    np.add.at(total, codes[~single], z[~single])
    points, member, centroids = z[single], codes[single], before
    while True:
        n = count + np.bincount(member, minlength=len(before))
        sums = total + (member == np.arange(len(before))[:, None]).astype(float) @ points
        centroids = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centroids)
        # Rounding of the distances must not hide a change.
        if np.sqrt(((centroids - before) ** 2).sum(axis=1)).max() >= margin * (1 - 1e-6) - 1e-9:
            return centroids, False
        nearest = _squared_distances(points, centroids).argmin(axis=1)
        if (nearest == member).all():
            return centroids, True
        member = nearest


def fit_kmeans(
    standardized: DataFrame,
    k: int = 5,
    starts: int = 20,
    seed: int = 42,
    features: Sequence[str] = CLUSTER_FEATURES,
    max_passes: int = 2000,
) -> list[list[float]]:
    """Centroids of the best of ``starts`` seeded k-means runs (lowest within-cluster sum of squares),
    each run until no point changes its cluster, in lexicographic order. Raises if ``max_passes`` passes
    don't get there.

    All starts advance together. A pass over the data settles most points for several Lloyd steps
    (see :func:`_sort_points`); the steps themselves run per start on the others. Only the ``starts x k``
    centroids travel to the driver. The winner is finally re-checked with exact JVM-side distances.
    """
    names = z_names(features)
    points = standardized.select(F.array(*names).alias("z")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centroids = np.array(_initial_centroids(standardized, k, starts, seed, names), dtype=float)
        active = list(range(starts))
        for _ in range(max_passes):
            before = centroids[active]

            def advance(rows: pd.DataFrame) -> pd.DataFrame:
                s = int(rows["s"].iloc[0])
                moved, settled = move_centroids(before[s], rows)
                return pd.DataFrame({"s": s, "settled": settled, "z": [moved.ravel().tolist()]})

            sorted_points = _sort_points(points, before)
            found = sorted_points.groupBy("s").applyInPandas(advance, "s int, settled boolean, z array<double>").collect()
            for row in found:
                centroids[active[row["s"]]] = np.reshape(row["z"], (k, -1))
            active = [active[row["s"]] for row in sorted(found) if not row["settled"]]
            if not active or not found:
                break
        else:
            raise RuntimeError(f"k-means did not settle within {max_passes} passes")
        cost = _costs(points, centroids)
    finally:
        points.unpersist()
    best = int(min(range(starts), key=lambda s: (cost[s], s)))
    return refine_kmeans(standardized, sorted(centroids[best].tolist()), features)


def _costs(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Within-cluster sum of squares of every start."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cost = np.zeros(len(centroids))
        for batch in filter(len, batches):
            z = batch.column("z").flatten().to_numpy().reshape(len(batch), -1)
            cost += [_squared_distances(z, c).min(axis=1).sum() for c in centroids]
        yield pa.RecordBatch.from_pydict({"s": pa.array(np.arange(len(cost), dtype=np.int32)), "cost": pa.array(cost)})

    cost = np.zeros(len(centroids))
    for row in points.mapInArrow(run, "s int, cost double").groupBy("s").agg(F.sum("cost").alias("cost")).collect():
        cost[row["s"]] = row["cost"]
    return cost


def refine_kmeans(
    standardized: DataFrame, centroids: list[list[float]], features: Sequence[str] = CLUSTER_FEATURES, max_steps: int = 2000
) -> list[list[float]]:
    """Exact Lloyd steps (JVM-side distances, ties to the lower index) until no centroid moves or no
    point changes its cluster. Raises if ``max_steps`` steps don't get there.

    Each step is one aggregate returning k rows; a centroid without members keeps
    its position. Centroids are returned in lexicographic order.
    """
    names = z_names(features)
    before = None
    for _ in range(max_steps):
        assigned = with_nearest(standardized.select(*names), centroids, "_c")
        # Rounding can move the centroids of a large table for ever, so unchanged members settle it too.
        assigned = with_nearest(assigned, before, "_b") if before else assigned.withColumn("_b", F.lit(-1))
        rows = assigned.groupBy("_c").agg(
            *[F.avg(n).alias(n) for n in names], F.count_if(F.col("_b") != F.col("_c")).alias("moved")
        ).collect()
        if not any(r["moved"] for r in rows):
            return centroids
        new = [list(c) for c in centroids]
        for r in rows:
            new[r["_c"]] = [float(r[n]) for n in names]
        shift = max(abs(a - b) for old, cur in zip(centroids, new) for a, b in zip(old, cur))
        before, centroids = centroids, sorted(new)
        if shift <= 1e-12:
            return centroids
    raise RuntimeError(f"k-means did not settle within {max_steps} steps")


def kmeans_assign(standardized: DataFrame, centroids: Sequence[Sequence[float]], features: Sequence[str] = CLUSTER_FEATURES) -> DataFrame:
    """``msno, kmeans_cluster``: the nearest centroid, ties to the lower number."""
    return with_nearest(standardized, centroids, "kmeans_cluster").select("msno", "kmeans_cluster")
