"""Cluster vectors around centroids in whole numbers, so that every run and every partitioning gives the same result.

All work on vectors is built from Spark's own array functions and column sums.
The driver holds the centroids alone: k times the vectors' length numbers,
however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from piilens.session import materialize, spread

Centroids = list[tuple[int, ...]]


def whole_vectors(vectors: DataFrame, length: int, scale: float, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id, v``: the vectors of ``length`` finite components, each component x as ``floor(scale * x)``.

    Null vectors, other lengths and vectors with a null, infinite or NaN
    component are left out. Numbers so large that squared distances could
    leave 64 bits raise an error.
    """
    largest = isqrt((1 << 62) // max(length, 1)) // 2
    x = F.transform(vector_col, lambda c: c.cast("double"))
    kept = vectors.select(F.col(id_col).alias("id"), x.alias("x")).where(
        (F.size("x") == length) & F.forall("x", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    )
    whole = F.transform("x", lambda c: F.when(F.abs(c * scale) < largest, F.floor(c * scale)).otherwise(
        F.raise_error(F.lit(f"a vector component is beyond {largest} after scaling")).cast("long")
    ))
    return kept.select("id", whole.alias("v"))


def first_centroids(vectors: DataFrame, k: int, seed: str) -> Centroids:
    """The ``k`` vectors with the smallest SHA-256 of ``<seed>:<id>``; all, if there are fewer."""
    drawn = F.sha2(F.concat_ws(":", F.lit(seed), F.col("id").cast("string")), 256)
    return [tuple(r.v) for r in vectors.orderBy(drawn, "v").limit(k).collect()]


def whole_array(numbers: Sequence[int]) -> str:
    """The SQL of an array of longs."""
    return f"array({','.join(f'{x}L' for x in numbers)})"


def nearest_centroid(centroids: Centroids) -> Column:
    """``struct<distance, cluster>`` of the centroid nearest to ``v`` by squared Euclidean distance; ties go to the smaller number.

    Written as SQL, which reaches Spark in one call however many numbers it holds.
    """
    distance = lambda c: f"aggregate(zip_with(v, {whole_array(c)}, (a, b) -> (a - b) * (a - b)), 0L, (total, x) -> total + x)"
    return F.expr(f"array_min(array({', '.join(f'struct({distance(c)} as distance, {i} as cluster)' for i, c in enumerate(centroids))}))")


def moved_centroids(vectors: DataFrame, centroids: Centroids, length: int) -> Centroids:
    """Each centroid at the floor of its vectors' mean; one without vectors stays."""
    near = vectors.select("v", nearest_centroid(centroids)["cluster"].alias("cluster"))
    columns = near.selectExpr("cluster", *(f"v[{i}] as c{i}" for i in range(length)))
    sums = columns.groupBy("cluster").agg(F.expr("count(*) as n"), *(F.expr(f"sum(c{i}) as c{i}") for i in range(length)))
    moved = list(centroids)
    for row in sums.collect():  # at most k rows
        moved[row["cluster"]] = tuple(row[f"c{i}"] // row["n"] for i in range(length))
    return moved


def clusters(
    vectors: DataFrame,
    k: int = 8,
    rounds: int = 10,
    length: int = 64,
    scale: float = 1024.0,
    seed: str = "3",
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Assign every vector to one of ``k`` centroids, moved ``rounds`` times.

    Returns the id, ``cluster``, ``distance`` (squared, in scaled units),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all vectors) and ``centroid``. Vectors that :func:`whole_vectors`
    leaves out get no row; repeated rows each get one and count each time. An
    empty table gives no rows. Other columns are not read.
    """
    whole = materialize(spread(whole_vectors(vectors, length, scale, id_col, vector_col)))
    centroids = first_centroids(whole, k, seed)
    schema = "cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
    if not centroids:
        return whole.select(F.col("id").alias(id_col), F.from_json(F.lit("{}"), schema).alias("c")).select(id_col, "c.*")
    for _ in range(rounds):
        moved = moved_centroids(whole, centroids, length)
        if moved == centroids:  # later rounds would change nothing
            break
        centroids = moved
    near = whole.select("id", nearest_centroid(centroids).alias("near")).select("id", "near.cluster", "near.distance")
    sums = {r["cluster"]: r["total"] for r in near.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    return near.select(
        F.col("id").alias(id_col), "cluster", "distance",
        F.get(F.expr(whole_array([sums.get(i, 0) for i in range(len(centroids))])), "cluster").alias("cluster_inertia"),
        F.lit(sum(sums.values())).cast("long").alias("inertia"),
        F.get(F.expr(f"array({','.join(map(whole_array, centroids))})"), "cluster").alias("centroid"),
    )
