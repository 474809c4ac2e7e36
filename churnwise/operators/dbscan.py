"""Exact DBSCAN on two-dimensional points as Spark joins and aggregates.

Points are bucketed into square cells of side eps/sqrt(2), so any two points in
one cell are within eps of each other, and a point's neighbours all lie in the
5x5 block of cells around it. Identical points are first collapsed into one
weighted location.

* Core points: every location in a cell holding at least ``min_samples`` points
  is core without any distance test; locations in the other (sparse) cells
  count their neighbours by a join against the 5x5 block.
* Clusters: core locations in one cell are always connected, so components are
  found on the much smaller graph of cells (links decided on an 8x8 sub-cell
  grid), by minimum-label propagation with pointer jumping, checkpointed every round.
* Border points join the lowest-numbered cluster among the core points within eps.

Clusters are numbered 0, 1, ... in ascending order of the smallest key among
their core points; points in no cluster are noise (-1).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.operators.ordering import global_rank
from churnwise.session import materialize

NOISE = -1
SUBCELLS = 8
"""Sub-cells per cell side used to decide links between cells without comparing every point pair."""
# The four corners of the 5x5 block lie a full cell away both ways, which is beyond eps.
_OFFSETS = [(dx, dy) for dx in range(-2, 3) for dy in range(-2, 3) if abs(dx) + abs(dy) < 4]
_FORWARD = [(dx, dy) for dx, dy in _OFFSETS if dx > 0 or (dx == 0 and dy > 0)]
_MARGIN = 1e-9


def _neighbour_cells() -> F.Column:
    return F.explode(
        F.array(*[F.struct((F.col("cx") + dx).alias("ncx"), (F.col("cy") + dy).alias("ncy")) for dx, dy in _OFFSETS])
    )


def _within(eps: float) -> F.Column:
    dx = F.col("x") - F.col("ox")
    dy = F.col("y") - F.col("oy")
    return dx * dx + dy * dy <= F.lit(eps * eps)


def _with_subcell(df: DataFrame, side: float) -> DataFrame:
    """Adds ``sx, sy``: the point's sub-cell within its cell on the 8x8 grid."""
    sub = side / SUBCELLS
    return df.withColumn(
        "sx", F.least(F.greatest(F.floor((F.col("x") / F.lit(sub)) - F.col("cx") * SUBCELLS), F.lit(0)), F.lit(SUBCELLS - 1))
    ).withColumn(
        "sy", F.least(F.greatest(F.floor((F.col("y") / F.lit(sub)) - F.col("cy") * SUBCELLS), F.lit(0)), F.lit(SUBCELLS - 1))
    )


def _point_to_subcell(side: float, eps: float) -> tuple[F.Column, F.Column]:
    """(sure, maybe) for a point ``x, y`` and sub-cell ``ncx, ncy, nsx, nsy``: every point of the sub-cell
    is within eps, or some point may be."""
    sub = side / SUBCELLS
    x0 = (F.col("ncx") * SUBCELLS + F.col("nsx")) * F.lit(sub)
    y0 = (F.col("ncy") * SUBCELLS + F.col("nsy")) * F.lit(sub)
    x1, y1 = x0 + F.lit(sub), y0 + F.lit(sub)
    px, py = F.col("x"), F.col("y")
    near_x = F.greatest(x0 - px, F.lit(0.0), px - x1)
    near_y = F.greatest(y0 - py, F.lit(0.0), py - y1)
    far_x = F.greatest(F.abs(px - x0), F.abs(px - x1))
    far_y = F.greatest(F.abs(py - y0), F.abs(py - y1))
    sure = far_x * far_x + far_y * far_y <= F.lit((eps * (1 - _MARGIN)) ** 2)
    maybe = near_x * near_x + near_y * near_y <= F.lit((eps * (1 + _MARGIN)) ** 2)
    return sure, maybe


def _cell_edges(core: DataFrame, side: float, eps: float) -> DataFrame:
    """Both directions of every link between cells whose core locations come within eps.

    Each cell's core locations are summarised by the occupied sub-cells of an
    8x8 grid. For a pair of cells, two occupied sub-cells whose farthest corners
    are within eps prove a link, and pairs whose nearest edges are beyond eps are
    ruled out, so dense cells are linked without comparing their points. Only
    cell pairs left undecided compare the locations of the undecided sub-cells.
    """
    sub = side / SUBCELLS
    located = core.select(
        "cx", "cy", "x", "y",
        F.least(F.greatest(F.floor((F.col("x") / F.lit(sub)) - F.col("cx") * SUBCELLS), F.lit(0)), F.lit(SUBCELLS - 1)).alias("sx"),
        F.least(F.greatest(F.floor((F.col("y") / F.lit(sub)) - F.col("cy") * SUBCELLS), F.lit(0)), F.lit(SUBCELLS - 1)).alias("sy"),
    )
    occupied = located.select("cx", "cy", "sx", "sy").distinct()
    # Sub-cell offsets in sub-cell units between a sub-cell of (cx, cy) and one of (ncx, ncy).
    here = occupied.select(
        "cx", "cy", "sx", "sy",
        F.explode(F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in _FORWARD])).alias("o"),
    ).select("cx", "cy", "sx", "sy", (F.col("cx") + F.col("o.dx")).alias("ncx"), (F.col("cy") + F.col("o.dy")).alias("ncy"))
    there = occupied.select(F.col("cx").alias("ncx"), F.col("cy").alias("ncy"), F.col("sx").alias("nsx"), F.col("sy").alias("nsy"))
    gx = F.abs((F.col("ncx") - F.col("cx")) * SUBCELLS + F.col("nsx") - F.col("sx"))
    gy = F.abs((F.col("ncy") - F.col("cy")) * SUBCELLS + F.col("nsy") - F.col("sy"))
    near2 = (F.greatest(gx - 1, F.lit(0)) * sub) ** 2 + (F.greatest(gy - 1, F.lit(0)) * sub) ** 2
    far2 = ((gx + 1) * sub) ** 2 + ((gy + 1) * sub) ** 2
    limit_in = (eps * (1 - _MARGIN)) ** 2
    limit_out = (eps * (1 + _MARGIN)) ** 2
    pairs = here.join(there, ["ncx", "ncy"]).select(
        "cx", "cy", "ncx", "ncy", "sx", "sy", "nsx", "nsy", (far2 <= limit_in).alias("sure"), (near2 <= limit_out).alias("maybe")
    ).where("maybe")
    verdict = pairs.groupBy("cx", "cy", "ncx", "ncy").agg(F.max(F.col("sure").cast("int")).alias("sure"))
    certain = verdict.where("sure = 1").select("cx", "cy", "ncx", "ncy")
    undecided = pairs.join(verdict.where("sure = 0").select("cx", "cy", "ncx", "ncy"), ["cx", "cy", "ncx", "ncy"], "left_semi")
    left = located.select("cx", "cy", "sx", "sy", "x", "y")
    right = located.select(
        F.col("cx").alias("ncx"), F.col("cy").alias("ncy"), F.col("sx").alias("nsx"), F.col("sy").alias("nsy"),
        F.col("x").alias("ox"), F.col("y").alias("oy"),
    )
    checked = (
        undecided.select("cx", "cy", "ncx", "ncy", "sx", "sy", "nsx", "nsy")
        .join(left, ["cx", "cy", "sx", "sy"])
        .join(right, ["ncx", "ncy", "nsx", "nsy"])
        .where(_within(eps))
        .select("cx", "cy", "ncx", "ncy")
        .distinct()
    )
    forward = certain.unionByName(checked).distinct()
    return forward.unionByName(
        forward.select(F.col("ncx").alias("cx"), F.col("ncy").alias("cy"), F.col("cx").alias("ncx"), F.col("cy").alias("ncy"))
    )


def _cell_id(cx: F.Column, cy: F.Column) -> F.Column:
    return (cx + F.lit(1 << 30)) * F.lit(1 << 31) + (cy + F.lit(1 << 30))


def components(cells: DataFrame, edges: DataFrame) -> DataFrame:
    """``cx, cy, component``: connected components of the cell graph, labelled by their smallest cell id.

    Minimum-label propagation with pointer jumping: each round a cell takes the
    smallest label among itself and its neighbours, then the label of that
    label, so the number of rounds grows with the logarithm of the graph's
    diameter. Labels are checkpointed every round.
    """
    ids = cells.select("cx", "cy", _cell_id(F.col("cx"), F.col("cy")).alias("node"))
    links = edges.select(
        _cell_id(F.col("cx"), F.col("cy")).alias("node"), _cell_id(F.col("ncx"), F.col("ncy")).alias("other")
    )
    labels = materialize(ids.select("node", F.col("node").alias("label")))
    while True:
        seen = links.join(labels.select(F.col("node").alias("other"), F.col("label").alias("nl")), "other").groupBy(
            "node"
        ).agg(F.min("nl").alias("nl"))
        spread = labels.join(seen, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("nl"), F.col("label"))).alias("label")
        )
        jumped = spread.join(
            spread.select(F.col("node").alias("label"), F.col("label").alias("ll")), "label", "left"
        ).select("node", F.least(F.col("label"), F.coalesce(F.col("ll"), F.col("label"))).alias("label"))
        updated = materialize(
            jumped.join(labels.select("node", F.col("label").alias("old")), "node").select(
                "node", "label", (F.col("label") < F.col("old")).alias("changed")
            )
        )
        changed = updated.where("changed").limit(1).count()
        labels = updated.drop("changed")
        if changed == 0:
            break
    return ids.join(labels, "node").select("cx", "cy", F.col("label").alias("component"))


def dbscan(
    points: DataFrame,
    eps: float = 0.8,
    min_samples: int = 25,
    key: str = "msno",
    x: str = "PCA_1",
    y: str = "PCA_2",
) -> DataFrame:
    """``key, dbscan_cluster`` for every point; -1 is noise. A point counts itself as a neighbour."""
    side = eps / math.sqrt(2.0)
    pts = points.select(F.col(key).alias("key"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    locations = materialize(
        pts.groupBy("x", "y")
        .agg(F.count(F.lit(1)).alias("w"), F.min("key").alias("min_key"))
        .select(
            "x", "y", "w", "min_key",
            F.floor(F.col("x") / F.lit(side)).alias("cx"),
            F.floor(F.col("y") / F.lit(side)).alias("cy"),
        )
    )
    cell_weight = locations.groupBy("cx", "cy").agg(F.sum("w").alias("cell_w"))
    located = locations.join(cell_weight, ["cx", "cy"])

    # Neighbour counts for locations in sparse cells (dense-cell locations are core outright).
    # Sparse neighbour cells are compared point by point (they hold fewer than min_samples points);
    # dense neighbour cells are compared by sub-cell, testing points only where the eps circle cuts one.
    dense_cells = cell_weight.where(F.col("cell_w") >= min_samples).select(
        F.col("cx").alias("ncx"), F.col("cy").alias("ncy")
    )
    sparse = located.where(F.col("cell_w") < min_samples).select("x", "y", "cx", "cy")
    candidates = sparse.select("x", "y", _neighbour_cells().alias("n")).select("x", "y", "n.ncx", "n.ncy")
    others = _with_subcell(locations.select("x", "y", "cx", "cy", "w"), side).select(
        F.col("cx").alias("ncx"), F.col("cy").alias("ncy"), F.col("sx").alias("nsx"), F.col("sy").alias("nsy"),
        F.col("x").alias("ox"), F.col("y").alias("oy"), "w",
    )
    to_sparse = (
        candidates.join(dense_cells, ["ncx", "ncy"], "left_anti")
        .join(others, ["ncx", "ncy"])
        .where(_within(eps))
        .select("x", "y", "w")
    )
    sub_weight = others.join(dense_cells, ["ncx", "ncy"], "left_semi").groupBy("ncx", "ncy", "nsx", "nsy").agg(
        F.sum("w").alias("sw")
    )
    sure, maybe = _point_to_subcell(side, eps)
    graded = (
        candidates.join(dense_cells, ["ncx", "ncy"], "left_semi")
        .join(sub_weight, ["ncx", "ncy"])
        .select("x", "y", "ncx", "ncy", "nsx", "nsy", "sw", sure.alias("sure"), maybe.alias("maybe"))
        .where("maybe")
    )
    wholesale = graded.where("sure").select("x", "y", F.col("sw").alias("w"))
    cut = (
        graded.where(~F.col("sure"))
        .select("x", "y", "ncx", "ncy", "nsx", "nsy")
        .join(others, ["ncx", "ncy", "nsx", "nsy"])
        .where(_within(eps))
        .select("x", "y", "w")
    )
    counts = to_sparse.unionByName(wholesale).unionByName(cut).groupBy("x", "y").agg(F.sum("w").alias("neighbours"))
    flagged = materialize(
        located.join(counts, ["x", "y"], "left").select(
            "x", "y", "cx", "cy", "w", "min_key",
            ((F.col("cell_w") >= min_samples) | (F.coalesce(F.col("neighbours"), F.lit(0)) >= min_samples)).alias("core"),
        )
    )
    core = flagged.where("core")

    # Cell graph: cells with core locations, linked when two of their core locations are within eps.
    core_cells = core.groupBy("cx", "cy").agg(F.min("min_key").alias("label"))
    edges = materialize(_cell_edges(core, side, eps))
    labels = components(core_cells.select("cx", "cy"), edges)
    labels = labels.join(core_cells, ["cx", "cy"]).groupBy("component").agg(F.min("label").alias("label")).join(
        labels, "component"
    ).select("cx", "cy", "label")

    numbering = global_rank(labels.select("label").distinct(), ["label"], rank_col="cluster_rank")
    cell_cluster = labels.join(numbering, "label").select(
        "cx", "cy", (F.col("cluster_rank") - 1).cast("int").alias("cluster")
    )
    core_located = core.join(cell_cluster, ["cx", "cy"]).select("x", "y", "cx", "cy", "cluster")

    # Border locations: non-core, within eps of a core location; lowest cluster number wins.
    # Core sub-cells entirely within eps settle a cluster at once; only cut sub-cells compare points.
    core_subs = _with_subcell(core_located, side).select(
        F.col("cx").alias("ncx"), F.col("cy").alias("ncy"), F.col("sx").alias("nsx"), F.col("sy").alias("nsy"),
        F.col("x").alias("ox"), F.col("y").alias("oy"), "cluster",
    )
    occupied = core_subs.select("ncx", "ncy", "nsx", "nsy", "cluster").distinct()
    near = (
        flagged.where(~F.col("core"))
        .select("x", "y", _neighbour_cells().alias("n"))
        .select("x", "y", "n.ncx", "n.ncy")
        .join(occupied, ["ncx", "ncy"])
        .select("x", "y", "ncx", "ncy", "nsx", "nsy", "cluster", sure.alias("sure"), maybe.alias("maybe"))
        .where("maybe")
    )
    settled = near.where("sure").select("x", "y", "cluster")
    tested = (
        near.where(~F.col("sure"))
        .select("x", "y", "ncx", "ncy", "nsx", "nsy")
        .join(core_subs, ["ncx", "ncy", "nsx", "nsy"])
        .where(_within(eps))
        .select("x", "y", "cluster")
    )
    border = settled.unionByName(tested).groupBy("x", "y").agg(F.min("cluster").alias("cluster"))
    assigned = core_located.select("x", "y", "cluster").unionByName(border)
    return (
        pts.join(assigned, ["x", "y"], "left")
        .select(F.col("key").alias(key), F.coalesce(F.col("cluster"), F.lit(NOISE)).cast("int").alias("dbscan_cluster"))
    )
