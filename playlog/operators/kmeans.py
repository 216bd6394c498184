"""Euclidean k-means over ``(source_id, features array<double>)`` tables.

Two ways to fit:

- :func:`fit_kmeans` starts k-means|| from a seed.
- :func:`fit_reproducible` starts where every engine can start: at the k rows
  with the smallest lower-case hex MD5 of the decimal ``source_id``, numbered in
  that order. Each iteration assigns every point to its nearest centre (lowest
  number on an exact tie) and moves each centre to its members' mean; an empty
  centre keeps its place. It stops when no centre moves or after ``max_iter``.

Both run MLlib's loop over cached points in the JVM, one small job an
iteration. The vectors are meant to be narrow, such as behaviour profiles; only
the k centres reach the Spark driver. Long and sparse vectors have
:mod:`playlog.operators.sparse_kmeans`.
"""

from __future__ import annotations

import math
import json
from collections.abc import Callable, Iterable, Sequence
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.clustering import KMeans as LloydKMeans
from pyspark.mllib.clustering import KMeansModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

Centres = list[list[float]]

PARALLEL_FITS = 4
"""Fits of a cost curve that run at the same time over the cached points."""

POINTS_PER_TASK = 200_000
"""Points that a task of a fit reads in each pass, at most."""

TOLERANCE = 1e-4
"""A seeded fit ends when no centre moves farther."""

COST_CURVE_KS = tuple(range(2, 19, 2))
"""Cluster counts of a cost curve: 2, 4, ..., 18."""


def check_vectors(vectors: DataFrame, column: str = "features") -> tuple[int, int]:
    """Validate points before a fit; return ``(rows, width)``.

    One aggregate job checks that there are rows and that no element is null,
    NaN or infinite. The width is the longest array; shorter arrays stand for
    the same vector padded with zeros at the end. A failure raises
    ``ValueError`` naming an offending source.
    """
    bad = F.exists(
        F.col(column),
        lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))),
    ) | F.col(column).isNull()
    stats = vectors.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(F.size(column)).alias("min_width"),
        F.max(F.size(column)).alias("max_width"),
        F.count_if(bad).alias("bad"),
        F.min(F.when(bad, F.col("source_id"))).alias("bad_source"),
    ).first()
    if stats["rows"] == 0:
        raise ValueError("k-means needs at least one point; the input is empty")
    if stats["bad"]:
        raise ValueError(
            f"{stats['bad']} point(s) have a null or non-finite feature, "
            f"e.g. source {stats['bad_source']}"
        )
    return stats["rows"], stats["max_width"]


def labelled(vectors: DataFrame, centres: Centres, column: str = "features") -> DataFrame:
    """Each point with its nearest centre: ``source_id, v, cluster, sq_dist``.

    Exact ties go to the lowest cluster number, because structs compare field by
    field. The centres are one constant beside the plan, not part of its text,
    so every pass runs the same compiled code. A point shorter than the centres
    ends in zeros.
    """
    distance = "aggregate(zip_with(v, c, (a, b) -> (coalesce(a, 0D) - b) * (coalesce(a, 0D) - b)), 0D, (s, x) -> s + x)"
    nearest = (
        f"array_min(transform(from_json('{_json(centres)}', 'array<array<double>>'), "
        f"(c, j) -> named_struct('sq_dist', {distance}, 'cluster', j)))"
    )
    best = vectors.selectExpr("source_id", f"`{column}` AS v").selectExpr("source_id", "v", f"{nearest} AS best")
    return best.selectExpr("source_id", "v", "best.cluster", "best.sq_dist")


def _json(centres: Centres) -> str:
    return json.dumps([[float(x) for x in c] for c in centres])


def assign(vectors: DataFrame, centres: Centres, column: str = "features") -> DataFrame:
    """``source_id, cluster, sq_dist`` for every point; ids stay on their rows."""
    return labelled(vectors, centres, column).select(
        "source_id", F.col("cluster").cast("int").alias("cluster"), "sq_dist"
    )


def wsse(vectors: DataFrame, centres: Centres, column: str = "features") -> DataFrame:
    """One row, ``wsse``: summed squared distance of every point to its nearest centre."""
    return labelled(vectors, centres, column).agg(
        F.coalesce(F.sum("sq_dist"), F.lit(0.0)).alias("wsse")
    )


def centres_frame(spark: SparkSession, centres: Centres) -> DataFrame:
    """Centres as a ``cluster int, center array<double>`` table."""
    schema = StructType([
        StructField("cluster", IntegerType(), False),
        StructField("center", ArrayType(DoubleType(), False), False),
    ])
    return spark.createDataFrame(
        [(j, [float(x) for x in c]) for j, c in enumerate(centres)], schema
    )


def read_centres(centres: DataFrame) -> Centres:
    """Collect a ``cluster, center`` table (k rows) ordered by cluster number.

    Clusters must be numbered 0..k-1, so a list index is a cluster number.
    """
    rows = centres.select("cluster", "center").orderBy("cluster").collect()
    numbers = [r["cluster"] for r in rows]
    if numbers != list(range(len(rows))):
        raise ValueError(f"cluster numbers must run from 0 without gaps, got {numbers}")
    if not rows:
        raise ValueError("a model needs at least one centre")
    return [list(r["center"]) for r in rows]


def cached_points(vectors: DataFrame, column: str = "features") -> DataFrame:
    """Persist and validate the points of a fit; the caller unpersists them.

    The points are rebalanced once, so Spark sizes the partitions by their
    bytes: each pass over a few points takes few tasks, over many points many.
    """
    cached = vectors.select("source_id", column).hint("rebalance").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        check_vectors(cached, column)
    except Exception:
        cached.unpersist()
        raise
    return cached


def cluster_stats(
    vectors: DataFrame, centres: Centres, column: str = "features"
) -> dict[int, tuple[int, list[float], float]]:
    """Per cluster: members, coordinate sums and summed squared distance."""
    sums = [F.expr(f"sum(coalesce(get(v, {i}), 0D))") for i in range(len(centres[0]))]
    rows = labelled(vectors, centres, column).groupBy("cluster").agg(
        F.count(F.lit(1)), F.sum("sq_dist"), F.array(*sums)
    )
    return {cluster: (members, total, cost) for cluster, members, cost, total in rows.collect()}


def _means(centres: Centres, sums: dict[int, tuple[int, list[float], float]]) -> Centres:
    updated = []
    for j, old in enumerate(centres):
        if j in sums:
            members, total, _ = sums[j]
            updated.append([s / members for s in total])
        else:
            updated.append([float(x) for x in old])
    return updated


def update_step(vectors: DataFrame, centres: Centres, column: str = "features") -> DataFrame:
    """One Lloyd step: ``cluster, members, center`` for every given centre.

    An empty centre keeps its coordinates and reports 0 members.
    """
    spark = vectors.sparkSession
    sums = cluster_stats(vectors, centres, column)
    new = _means(centres, sums)
    schema = StructType([
        StructField("cluster", IntegerType(), False),
        StructField("members", LongType(), False),
        StructField("center", ArrayType(DoubleType(), False), False),
    ])
    rows = [(j, sums.get(j, (0, None, 0.0))[0], c) for j, c in enumerate(new)]
    return spark.createDataFrame(rows, schema)


def initial_centres(vectors: DataFrame, k: int, column: str = "features") -> Centres:
    """The k points with the smallest hex MD5 of their decimal ``source_id``.

    Centres are padded with zeros to the longest point.
    """
    rows = (
        vectors.select("source_id", column, F.md5(F.col("source_id").cast("string")).alias("_h"))
        .orderBy("_h", "source_id")
        .limit(k)
        .collect()
    )
    width = vectors.agg(F.max(F.size(column))).first()[0]
    return [list(r[column]) + [0.0] * (width - len(r[column])) for r in rows]


def overall_mean(vectors: DataFrame, width: int, column: str = "features") -> Centres:
    """The mean of all points as the only centre."""
    start = [[0.0] * width]
    return _means(start, cluster_stats(vectors, start, column))


def _padded(column: str, width: int) -> Column:
    return F.concat(F.col(column), F.array_repeat(F.lit(0.0), F.lit(width) - F.size(column)))


def _in_few_tasks(vectors: DataFrame) -> DataFrame:
    """The persisted points for the passes of a fit, in which every task reports to the Spark driver."""
    return vectors.coalesce(1 + vectors.count() // POINTS_PER_TASK)


def _moved(vectors: DataFrame, start: Centres, max_iter: int, epsilon: float, column: str) -> Centres:
    """The given centres after Lloyd passes, until none moves farther than ``epsilon``."""
    points = _in_few_tasks(vectors).select(_padded(column, len(start[0]))).rdd.map(lambda row: row[0])
    model = LloydKMeans.train(
        points, len(start), maxIterations=max_iter, epsilon=epsilon, initialModel=KMeansModel(start)
    )
    return [[float(x) for x in c] for c in model.clusterCenters]


def fit_reproducible(vectors: DataFrame, k: int = 8, max_iter: int = 100, column: str = "features") -> Centres:
    """Centres of the deterministic fit.

    ``vectors`` should be persisted by the caller. Centres that move by rounding
    errors alone count as unmoved.
    """
    start = initial_centres(vectors, k, column)
    if not start or max_iter < 1:
        return start
    largest = max(math.hypot(*c) for c in start)
    return _moved(vectors, start, max_iter, 1e-12 * largest, column)


def fit_with_members(
    vectors: DataFrame, k: int = 8, max_iter: int = 100, column: str = "features"
) -> list[tuple[int, list[float], int, float]]:
    """``(cluster, centre, members, cost)`` of the deterministic fit.

    Members and cost are those of the assignment that the centres are the means
    of, also where the fit ends at ``max_iter`` with centres still moving.
    """
    before = fit_reproducible(vectors, k, max_iter - 1, column)
    stats = cluster_stats(vectors, before, column)
    centres = _means(before, stats)
    away = F.expr("aggregate(zip_with(v, get(c, cluster), (a, b) -> (coalesce(a, 0D) - b) * (coalesce(a, 0D) - b)), 0D, (s, x) -> s + x)")
    members = labelled(vectors, before, column).withColumn("c", F.from_json(F.lit(_json(centres)), "array<array<double>>"))
    costs = dict(members.groupBy("cluster").agg(F.sum(away)).collect())
    return [(j, c, stats[j][0] if j in stats else 0, costs.get(j, 0.0)) for j, c in enumerate(centres)]


def fit_kmeans(
    vectors: DataFrame,
    k: int = 8,
    max_iter: int = 100,
    seed: int = 42,
    column: str = "features",
    checked: bool = False,
) -> Centres:
    """Fit ``pyspark.ml`` k-means (k-means|| start) and return its centres.

    The row solver returns fewer than k centres when there are fewer distinct
    points, instead of failing. Always seeded, so a rerun on the same
    partitioning gives the same model.
    """
    width = vectors.agg(F.max(F.size(column))).first()[0] if checked else check_vectors(vectors, column)[1]
    points = vectors.select(array_to_vector(_padded(column, width)).alias("_vec"))
    start = KMeans(k=k, maxIter=0, seed=seed, featuresCol="_vec", solver="row").fit(points)
    return _moved(vectors, [c.tolist() for c in start.clusterCenters()], max_iter, TOLERANCE, column)


def wsse_value(vectors: DataFrame, centres: Centres, column: str = "features") -> float:
    """:func:`wsse` as a Python float."""
    return float(wsse(vectors, centres, column).first()["wsse"])


def curve(spark: SparkSession, ks: Iterable[int], cost: Callable[[int], float]) -> DataFrame:
    """``k, wsse`` with the cost of a fit for each k, several fits at a time."""
    ks = list(ks)
    with ThreadPool(PARALLEL_FITS) as pool:
        costs = pool.map(inheritable_thread_target(spark)(cost), ks, chunksize=1)
    schema = StructType([
        StructField("k", IntegerType(), False), StructField("wsse", DoubleType(), False)
    ])
    return spark.createDataFrame(list(zip(ks, costs)), schema)


def cost_curve(
    vectors: DataFrame,
    ks: Iterable[int] = COST_CURVE_KS,
    reproducible: bool = False,
    max_iter: int = 100,
    seed: int = 42,
    column: str = "features",
) -> DataFrame:
    """``k, wsse`` for each k: the cost of a fresh fit with that many centres.

    The points are persisted once for the whole sweep.
    """
    points = cached_points(vectors, column)

    def cost(k: int) -> float:
        if reproducible:
            return wsse_value(points, fit_reproducible(points, k, max_iter, column), column)
        return wsse_value(points, fit_kmeans(points, k, max_iter, seed, column, checked=True), column)

    try:
        return curve(vectors.sparkSession, ks, cost)
    finally:
        points.unpersist()


def elbow(costs: Sequence[tuple[int, float]]) -> int:
    """The k of a cost curve farthest below the chord from its first to last point.

    Both axes are scaled to [0, 1] first; a flat or two-point curve gives its
    first k.
    """
    points = sorted(costs)
    if len(points) < 3:
        return points[0][0]
    (k0, c0), (k1, c1) = points[0], points[-1]
    span_k, span_c = (k1 - k0) or 1, (c0 - c1) or 1.0
    best_k, best_gap = points[0][0], -math.inf
    for k, c in points:
        x = (k - k0) / span_k
        y = (c - c1) / span_c
        gap = (1.0 - x) - y
        if gap > best_gap:
            best_k, best_gap = k, gap
    return best_k
