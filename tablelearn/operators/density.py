"""Dense groups of points in the plane, of any number and shape, and the strays between them.

A point is dense when a given share of all points lies near it.  Dense points near each other
are in one group; any other point near a dense one joins the group of its nearest dense point.

Equal points are counted together first.  The plane is cut into squares so small that two points
in one are always near each other, so a square's dense points are one group already, and only
squares have to be linked.  As every dense square has the share of all points around it, there
are at most 25 / share of them, and linking them is left to the driver.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.session import stored

#: Distances that differ by less than this are equal.
EXACT = 1e-9
#: Points compared with those around them at once.
BLOCK = 256


def around(spots: DataFrame) -> DataFrame:
    """Each spot in all squares that near points may lie in; ``own`` marks its own square."""
    steps = F.sequence(F.lit(-2), F.lit(2))
    moved = spots.withColumn("di", F.explode(steps)).withColumn("dj", F.explode(steps))
    own = (F.col("di") == 0) & (F.col("dj") == 0)
    return moved.select("x", "y", "n", "i", "j", "dense", (F.col("i") + F.col("di")).alias("to_i"), (F.col("j") + F.col("dj")).alias("to_j"), own.alias("own"))


def distances(own: pd.DataFrame, others: pd.DataFrame):
    """Blocks of ``own`` rows with their distances to all of ``others``."""
    for at in range(0, len(own), BLOCK):
        block = own.iloc[at : at + BLOCK]
        dx, dy = (np.subtract.outer(block[c].to_numpy(), others[c].to_numpy()) for c in "xy")
        yield block, np.sqrt(dx * dx + dy * dy)


def link(pairs: list[tuple], lowest: dict) -> dict:
    """A group number for each square; groups are numbered by their ``lowest`` point."""
    above = {square: square for square in lowest}

    def top(square):
        while above[square] != square:
            above[square] = square = above[above[square]]
        return square

    for a, b in pairs:
        above[top(a)] = top(b)
    first: dict = {}
    for square, point in lowest.items():
        first[top(square)] = min(point, first.get(top(square), point))
    number = {root: n for n, root in enumerate(sorted(first, key=first.get))}
    return {square: number[top(square)] for square in lowest}


def density_clusters(points: DataFrame, radius: float, share: float, id: str = "line_id") -> DataFrame:
    """``id``, ``cluster_id`` (null for strays) and ``dense`` for every point (``x``, ``y``).

    A point is dense if at least ``share`` of all points, itself included, are within ``radius``.
    Groups are numbered from 0 by their lowest dense point (x, then y), and equally near dense
    points are told apart likewise.  Points without a coordinate are left out.
    """
    spark, side = points.sparkSession, radius / math.sqrt(2)
    points = points.where("x is not null and y is not null")
    squares = [F.floor(F.col(c) / side).alias(s) for c, s in (("x", "i"), ("y", "j"))]
    spots = stored(points.groupBy("x", "y").agg(F.count("*").alias("n")).select("x", "y", "n", *squares, F.lit(False).alias("dense")))
    total = spots.agg(F.sum("n")).first()[0] or 0
    least = math.ceil(Fraction(str(share)) * total)

    def count(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for block, far in distances(group[group["own"]], group):
            near = (far <= radius + EXACT) @ group["n"].to_numpy()
            found.append(block.assign(dense=near >= least))
        return pd.concat(found)[list(schema)] if found else pd.DataFrame(columns=list(schema))

    schema = {"x": "double", "y": "double", "n": "long", "i": "long", "j": "long", "dense": "boolean"}
    layout = ", ".join(f"{c} {t}" for c, t in schema.items())
    marked = stored(around(spots).groupBy("to_i", "to_j").applyInPandas(count, layout))
    dense = around(marked.where("dense"))

    def links(group: pd.DataFrame) -> pd.DataFrame:
        found = set()
        own, others = group[group["own"]], group[~group["own"]]
        for block, far in distances(own, others):
            close = (far <= radius + EXACT).any(axis=0)
            found |= {(*block[["i", "j"]].iloc[0], *square) for square in others.loc[close, ["i", "j"]].itertuples(index=False)}
        return pd.DataFrame(list(found), columns=["i", "j", "to_i", "to_j"])

    pairs = dense.groupBy("to_i", "to_j").applyInPandas(links, "i long, j long, to_i long, to_j long").collect()
    lowest = marked.where("dense").groupBy("i", "j").agg(F.min(F.struct("x", "y")).alias("point")).collect()
    groups = link([((r["i"], r["j"]), (r["to_i"], r["to_j"])) for r in pairs], {(r["i"], r["j"]): tuple(r["point"]) for r in lowest})

    def join(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        own, others = group[group["own"]], group[group["dense"]].sort_values(["x", "y"])
        if len(own) and len(others):
            for block, far in distances(own, others):
                nearest = (far <= far.min(axis=1)[:, None] + EXACT).argmax(axis=1)
                near = far[np.arange(len(block)), nearest] <= radius + EXACT
                to = [groups[square] for square in others.iloc[nearest][["i", "j"]].itertuples(index=False, name=None)]
                found.append(pd.DataFrame({"x": block["x"], "y": block["y"], "cluster_id": pd.array(to, "Int32"), "dense": block["dense"]}).assign(near=near))
            whole = pd.concat(found)
            whole.loc[~whole["near"], "cluster_id"] = pd.NA
            return whole.drop(columns="near")
        return pd.DataFrame({"x": own["x"], "y": own["y"], "cluster_id": pd.array([None] * len(own), "Int32"), "dense": own["dense"]})

    # every spot in its own square, and the dense ones also in those around
    both = around(marked).where("own").union(dense.where("not own"))
    labels = both.groupBy("to_i", "to_j").applyInPandas(join, "x double, y double, cluster_id int, dense boolean")
    return points.select(id, "x", "y").join(labels, ["x", "y"]).select(id, "cluster_id", "dense")
