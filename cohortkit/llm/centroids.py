"""k-means over whole numbers, with distances ruled out by Ptolemy's inequality.

The distances of each vector to a few fixed pivots are worked out once and kept with it. For
two pivots p and s, a vector o and a centroid q, the inequality says

    |oq| * |ps|  >=  | |qp| * |os| - |qs| * |op| |

so pairs of pivots give a lower bound of |oq| without touching the vector. Only centroids
whose bound doesn't exceed the best distance so far are compared exactly. Bounds are rounded
down, so the result is the same as without them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.frames import keep

SCALE = 1024
LARGEST = 1 << 27  # of a component, so that squared distances fit 64 bits
SLACK = 1e-12  # share of the products that rounding may have changed, at most


def _lengths(x: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Distance of each row of `x` to each row of `to`, from exact squares."""
    return np.stack([np.sqrt(_squares(x, c)) for c in to], 1) if len(to) else np.zeros((len(x), 0))


def _squares(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return ((x - centre) ** 2).sum(1)


def lower_bounds(to_pivots: np.ndarray, centres: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Lower bound of each vector's distance to each centre, from the vectors' distances `to_pivots`."""
    own, between = _lengths(centres, pivots), _lengths(pivots, pivots)
    bound = np.zeros((len(to_pivots), len(centres)))
    for p, s in combinations(range(len(pivots)), 2):
        if between[p, s]:
            one, other = np.outer(to_pivots[:, s], own[:, p]), np.outer(to_pivots[:, p], own[:, s])
            np.maximum(bound, (np.abs(one - other) - SLACK * (one + other)) / between[p, s] * (1 - SLACK), out=bound)
    return bound


def nearest(x: np.ndarray, to_pivots: np.ndarray, centres: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centre of each vector (of equal ones the first) and the squared distance."""
    bound = lower_bounds(to_pivots, centres, pivots)
    at = bound.argmin(1)
    best = ((x - centres[at]) ** 2).sum(1)
    for number, centre in enumerate(centres):
        left = np.flatnonzero((bound[:, number] ** 2 * (1 - SLACK) <= best) & (at != number))
        exact = _squares(x[left], centre)
        closer = (exact < best[left]) | ((exact == best[left]) & (number < at[left]))
        at[left[closer]], best[left[closer]] = number, exact[closer]
    return at, best


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def clustered(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, width: int = 64) -> DataFrame:
    """k-means clusters of the vectors with `width` components, each turned into floor(1024 * x).

    `vectors` needs vec_id and embedding (an array of numbers); other columns are ignored.
    Vectors of other lengths or with null or non-finite components are left out; components
    beyond 2^27 count as that. The first centroids are the vectors with the smallest SHA-256
    of `<seed>:<vec_id>`; vectors without an id come last there. In each round all vectors go to the nearest
    centroid, which then moves to the mean of its vectors, rounded down. A centroid without
    vectors stays. Returns one row per vector: vec_id, cluster, distance (squared),
    cluster_inertia, inertia (distances summed over the cluster and over all) and
    centroid (its components). Fewer than `k` vectors make as many clusters.
    """
    whole = F.transform("embedding", lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * SCALE))).cast("int"))
    fits = (F.size("embedding") == width) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    kept = vectors.where(F.coalesce(fits, F.lit(False))).select("vec_id", whole.alias("v"))
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = kept.orderBy(name.asc_nulls_last(), "v").select("v").limit(k).collect()
    centres = np.array([r["v"] for r in chosen], np.int64).reshape(-1, width)
    pivots = centres

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = _lengths(_matrix(batch.column("v"), width).astype(np.int64), pivots)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(far), pa.list_(pa.float64()))], names=["vec_id", "v", "far"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    known = keep(kept.mapInArrow(measured, f"vec_id {id_type}, v array<int>, far array<double>"))

    def found(batch: pa.RecordBatch, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = _matrix(batch.column("v"), width).astype(np.int64)
        return x, *nearest(x, _matrix(batch.column("far"), len(pivots)), centres, pivots)

    for _ in range(rounds if len(centres) else 0):
        def totals(batches: Iterator[pa.RecordBatch], centres: np.ndarray = centres) -> Iterator[pa.RecordBatch]:
            """Sum of each component and number of vectors, by cluster."""
            for batch in batches:
                x, at, _ = found(batch, centres)
                for number in np.unique(at):
                    own = x[at == number]
                    yield pa.RecordBatch.from_pydict({"cluster": np.full(width, number, np.int32), "place": np.arange(width, dtype=np.int32),
                                                      "total": own.sum(0), "n": np.full(width, len(own))})

        sums = (known.mapInArrow(totals, "cluster int, place int, total long, n long").groupBy("cluster", "place")
                .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")))
        centres = centres.copy()
        for row in sums.collect():  # k x width rows
            centres[row["cluster"], row["place"]] = int(row["total"]) // row["n"]

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, at, best = found(batch, centres)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(at, pa.int32()), pa.array(best, pa.int64())],
                                             names=["vec_id", "cluster", "distance"])

    result = known.mapInArrow(assigned, f"vec_id {id_type}, cluster int, distance long")
    inertia = {r["cluster"]: r["total"] for r in result.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    clusters = vectors.sparkSession.createDataFrame(
        [(i, inertia.get(i, 0), sum(inertia.values()), c.tolist()) for i, c in enumerate(centres)],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return result.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")  # k rows
