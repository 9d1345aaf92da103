"""K-means clusters in exact integers, with each vector's nearest centroid found by Orchard's search.

Every centroid keeps the list of the others, nearest first.  A search stands at one centroid and walks
its list; at a closer centroid it moves there and starts on that list.  It ends where the list passes
twice the current distance: by the triangle inequality, nothing beyond can be closer.  Centroids that
were already compared are marked and skipped.

Vectors are never shuffled.  Each task sends one row of sums per centroid, so a round moves
(tasks x centroids) small rows, however large or uneven the clusters are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from craftmart.sources import tables

SCALE = 1024
SLICE_ROWS = 4096


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance between the rows of ``a`` and ``b``."""
    gap = a - b
    return np.einsum("...i,...i->...", gap, gap)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector (ties: the smaller number), and its squared distance."""
    gaps = squared(centroids[:, None], centroids[None])
    ahead = np.argsort(gaps + np.where(np.eye(len(gaps), dtype=bool), -1, 0), axis=1, kind="stable")[:, 1:]
    at, place = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), np.int64)
    best = squared(vectors, centroids[0])
    seen = np.zeros((len(vectors), len(centroids)), bool)
    seen[:, 0] = True
    walking = np.arange(len(vectors))
    while len(walking := walking[place[walking] < len(centroids) - 1]):
        other = ahead[at[walking], place[walking]]
        # Distances are squared, so twice the distance is four times the square.
        near = gaps[at[walking], other] <= 4 * best[walking]
        walking, other = walking[near], other[near]
        place[walking] += 1
        fresh = ~seen[walking, other]
        row, other = walking[fresh], other[fresh]
        seen[row, other] = True
        distance = squared(vectors[row], centroids[other])
        closer = (distance < best[row]) | ((distance == best[row]) & (other < at[row]))
        row = row[closer]
        at[row], best[row], place[row] = other[closer], distance[closer], 0
    return at, best


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(start, SLICE_ROWS)
            vectors = part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)
            yield part, vectors, *nearest(vectors, centroids)


def _sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per centroid with vectors in this task: its number, their count and their sum."""
    count, total = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
    for _, vectors, cluster, _ in _assigned(batches, centroids):
        np.add.at(total, cluster, vectors)
        count += np.bincount(cluster, minlength=len(centroids))
    used = np.flatnonzero(count)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used]), pa.array(total[used].tolist(), pa.list_(pa.int64()))],
                                     names=["cluster", "n", "total"])


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of its vectors, rounded down; one without vectors stays."""
    sums = vectors.mapInArrow(lambda batches: _sums(batches, centroids), "cluster long, n long, total array<long>")
    exact = [F.sum(F.col(c).cast("decimal(20,0)")) for c in ("n", "x")]
    means = (sums.select("cluster", "n", F.posexplode("total").alias("i", "x")).groupBy("cluster", "i")
             .agg(exact[0].alias("n"), exact[1].alias("x")))
    moved = centroids.copy()
    for row in means.collect():  # one value per centroid and component
        moved[row["cluster"], row["i"]] = int(row["x"]) // int(row["n"])
    return moved


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, size: int, scale: int = SCALE) -> DataFrame:
    """``vec_id, vector``: the vectors of ``size`` finite components, each scaled and rounded down to an integer.

    Raises an error for a component so large that squared distances would not fit 64 bits.
    """
    most = int((2**63 / (16 * size)) ** 0.5)
    bad = F.exists(vector_col, lambda x: F.coalesce(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(True)))
    value = lambda x: F.floor(x.cast("double") * scale)
    fits = lambda x: F.abs(x.cast("double") * scale) < most
    return rows.where((F.size(vector_col) == size) & ~bad).select(F.col(id_col).alias("vec_id"), F.transform(
        vector_col, lambda x: F.when(fits(x), value(x)).otherwise(F.raise_error(F.lit("vector component too large")).cast("long"))).alias("vector"))


def cluster(rows: DataFrame, k: int, size: int, rounds: int = 10, seed: int = 3, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every whole vector's cluster: ``vec_id, cluster, distance, cluster_inertia, inertia, centroid``.

    The first centroids are the ``k`` vectors whose ids have the smallest hash with ``seed``.  Rows
    whose vector is null, of another size or not finite are left out; fewer than ``k`` vectors give fewer
    clusters, and none give no rows.  Null and repeated ids stay as they are: every row is its own vector.
    Distances and inertia (their sum over the cluster, and over all) are squared.
    """
    spark = rows.sparkSession
    location = tables.new_run_location(spark, "clusters")
    vectors = tables.materialize(whole_vectors(rows, id_col, vector_col, size), f"{location}/vectors.parquet")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    chosen = [row["vector"] for row in vectors.orderBy(draw, "vector").limit(k).collect()]
    centroids = np.array(chosen, np.int64).reshape(len(chosen), size)
    for _ in range(rounds if chosen else 0):
        centroids = _moved(vectors, centroids)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, number, distance in _assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(number, pa.int32()), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    placed = tables.materialize(vectors.mapInArrow(place, f"vec_id {id_type}, cluster int, distance long"), f"{location}/placed.parquet")
    inertia = {row["cluster"]: row["s"] for row in placed.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    found = spark.createDataFrame([(i, s, sum(inertia.values()), centroids[i].tolist()) for i, s in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return placed.join(F.broadcast(found), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
