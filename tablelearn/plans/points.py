"""Point-file jobs: parse, reject, preview and cluster with k-means.

All clustering queries share one fit: k = 3, at most 2,000 Lloyd iterations, several seeded
k-means|| restarts, the cheapest kept and polished to an exact fixed point (see
``operators.cluster``).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators import cluster as km
from tablelearn.operators import points as pts
from tablelearn.operators.density import density_clusters
from tablelearn.operators.tables import preview
from tablelearn.session import run_folder
from tablelearn.sources.folder import table_path
from tablelearn.sources.points import read_point_lines, read_probe_points

K = 3
MAX_ITER = 2000
SWEEP = (2, 3, 4, 5, 6)
#: Points this close are near each other; a point with this share of all points near it is dense.
NEAR, DENSE_SHARE = 2.05, 0.015


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_point_lines(spark, table_path(folder, "point_lines"))


def probes(spark: SparkSession, folder: str) -> DataFrame:
    return read_probe_points(spark, table_path(folder, "probe_points"))


def point_parse(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, x, y) for every well-formed line."""
    return pts.parse_points(lines(spark, folder))


def point_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, line, reason) for every malformed line, written as a reject table."""
    out = run_folder(spark, "point_rejects")
    pts.point_rejects(lines(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def point_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` valid points in line order."""
    return preview(point_parse(spark, folder), n, ["line_id"])


def fit_points(spark: SparkSession, folder: str, k: int = K) -> tuple[DataFrame, km.KMeansFit]:
    points = point_parse(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    return points, km.kmeans_fit(points, ("x", "y"), k=k, max_iter=MAX_ITER)


def kmeans_centers(spark: SparkSession, folder: str) -> DataFrame:
    """(cluster_id, x, y) of the three fitted centres, numbered in (x, y) order."""
    points, fit = fit_points(spark, folder)
    points.unpersist()
    return km.centres_table(spark, fit).select("cluster_id", "x", "y")


def kmeans_cost(spark: SparkSession, folder: str) -> DataFrame:
    """(points, cost) of all parsed points against the fitted centres."""
    points, fit = fit_points(spark, folder)
    return km.cost(points, fit)


def kmeans_assign(spark: SparkSession, folder: str) -> DataFrame:
    """(probe_id, cluster_id, sq_distance) for each probe with both coordinates."""
    points, fit = fit_points(spark, folder)
    points.unpersist()
    return km.assign(probes(spark, folder), fit, keep=["probe_id"])


def kmeans_train_assign(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, cluster_id) for every parsed training point."""
    points, fit = fit_points(spark, folder)
    return km.assign(points, fit, keep=["line_id"]).select("line_id", "cluster_id")


def kmeans_cost_heldout(spark: SparkSession, folder: str) -> DataFrame:
    """(points, cost) of the probe points, which took no part in training."""
    points, fit = fit_points(spark, folder)
    points.unpersist()
    return km.cost(probes(spark, folder), fit)


def kmeans_k_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """(k, cost) for k = 2 ... 6."""
    return km.k_sweep(spark, point_parse(spark, folder), SWEEP, ("x", "y"), MAX_ITER)


def kmeans_silhouette_sample(spark: SparkSession, folder: str) -> DataFrame:
    """(k, centers, silhouette) for k = 2 ... 6, a second criterion beside the cost."""
    return km.silhouette_sweep(spark, point_parse(spark, folder), SWEEP, ("x", "y"), MAX_ITER)


def point_density_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dense groups of the parsed points, and the strays between them."""
    return density_clusters(point_parse(spark, folder), NEAR, DENSE_SHARE)


def point_kmeans_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parse, quarantine, preview, cluster, cost and assign probes; reports are written.

    Returns (cluster_id, x, y, size).  The job folder also holds ``rejects``, ``preview``,
    ``cost`` and ``probe_assignments``.
    """
    out = run_folder(spark, "point_kmeans_job")
    tagged = pts.tag_lines(lines(spark, folder))
    tagged.write.mode("overwrite").parquet(f"{out}/lines")
    stored = spark.read.parquet(f"{out}/lines")
    stored.where(F.col("reason").isNotNull()).select("line_id", "line", "reason").write.mode(
        "overwrite"
    ).parquet(f"{out}/rejects")
    points = stored.where(F.col("reason").isNull()).select("line_id", "x", "y")
    preview(points, 5, ["line_id"]).write.mode("overwrite").parquet(f"{out}/preview")
    fit = km.kmeans_fit(points, ("x", "y"), k=K, max_iter=MAX_ITER)
    km.cost(points, fit).write.mode("overwrite").parquet(f"{out}/cost")
    km.assign(probes(spark, folder), fit, keep=["probe_id"]).write.mode("overwrite").parquet(
        f"{out}/probe_assignments"
    )
    km.centres_table(spark, fit).write.mode("overwrite").parquet(f"{out}/centres")
    return spark.read.parquet(f"{out}/centres").orderBy("cluster_id")


# -- reference SQL (DuckDB dialect), read by tests ---------------------------------------

_TAGGED = r"""
WITH s AS (
  SELECT line_id, line,
         regexp_replace(line, '^\s+|\s+$', '', 'g') AS trimmed
  FROM point_lines),
t AS (
  SELECT *, list_transform(string_split(regexp_replace(trimmed, ',+$', ''), ','),
                           lambda tok: regexp_replace(tok, '^\s+|\s+$', '', 'g')) AS tokens
  FROM s),
tagged AS (
  SELECT line_id, line, tokens,
         CASE WHEN trimmed = '' THEN 'blank'
              WHEN len(tokens) <> 2 THEN 'width'
              WHEN NOT (regexp_full_match(tokens[1], '[+-]?[0-9]+(\.[0-9]+)?')
                        AND regexp_full_match(tokens[2], '[+-]?[0-9]+(\.[0-9]+)?'))
                THEN 'bad_token'
         END AS reason
  FROM t)"""

POINT_PARSE_SQL = _TAGGED + """
SELECT line_id, CAST(tokens[1] AS DOUBLE) AS x, CAST(tokens[2] AS DOUBLE) AS y
FROM tagged WHERE reason IS NULL"""

POINT_REJECTS_SQL = _TAGGED + """
SELECT line_id, line, reason FROM tagged WHERE reason IS NOT NULL"""

POINT_PREVIEW_SQL = POINT_PARSE_SQL + " ORDER BY line_id LIMIT 5"
