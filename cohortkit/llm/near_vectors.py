"""Near-duplicate vectors by product quantisation with inverted lists.

Vectors are put into the inverted list of their nearest centroid, and what remains is coded
by subspace: each part of it becomes the number of its nearest codeword. A query looks into
the lists nearest to it, where tables of distances to all codewords give the distance to
each coded vector. Whatever comes close enough is compared again by exact cosine.

The number of lists grows with the square root of the table. How many of them a query has to
look into is measured: some queries are compared with the whole table, and enough lists are
taken to hold their links.

Equal vectors are compared as one. Long lists are dealt out in blocks against blocks of their
queries. A block reports how many links each query has, and the links of a spanning forest,
never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.frames import components, keep

BLOCK = 2048
#: Distances held at once while rows look for their nearest centres.
CELLS = 1 << 22
#: Vectors that each further list is fitted on.
PER_LIST = 32
#: Vectors compared with the whole table to measure how many lists hold their links.
QUERIES = 256


def _nearest(x: np.ndarray, centres: np.ndarray, n: int = 1) -> np.ndarray:
    """Numbers of the `n` centres nearest to each row of `x`."""
    norms, found = (centres**2).sum(1), []
    for part in np.array_split(x, len(x) * len(centres) // CELLS + 1):
        far = norms - 2 * part @ centres.T
        found.append(far.argmin(1)[:, None] if n == 1 else np.argpartition(far, min(n, len(centres)) - 1, axis=1)[:, :n])
    return np.concatenate(found)


def _centres(x: np.ndarray, k: int, steps: int = 8) -> np.ndarray:
    """k-means over the rows of `x`, the same in every run."""
    centres = x[np.random.default_rng(0).choice(len(x), min(k, len(x)), replace=False)].copy()
    for _ in range(steps):
        at = _nearest(x, centres)[:, 0]
        n = np.bincount(at, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, at, x)
        centres[n > 0] = total[n > 0] / n[n > 0, None]
    return centres


@dataclass
class Quantiser:
    lists: np.ndarray  # coarse centroids
    words: list[np.ndarray]  # codewords of each subspace
    error: float  # that codes add to a distance, at most for nearly all vectors

    @staticmethod
    def fit(x: np.ndarray, lists: np.ndarray, n_parts: int = 8, n_words: int = 64) -> Quantiser:
        rest = x - lists[_nearest(x, lists)[:, 0]]
        parts = np.array_split(np.arange(x.shape[1]), min(n_parts, x.shape[1]))
        fitted = Quantiser(lists, [_centres(rest[:, p], n_words) for p in parts], 0.0)
        left = np.sqrt(((rest - fitted.decoded(fitted.codes(rest))) ** 2).sum(1))
        fitted.error = float(np.quantile(left, 0.999)) * 1.1
        return fitted

    def split(self, x: np.ndarray) -> list[np.ndarray]:
        return np.split(x, np.cumsum([w.shape[1] for w in self.words])[:-1], axis=1)

    def codes(self, rest: np.ndarray) -> np.ndarray:
        return np.stack([_nearest(x, w)[:, 0] for x, w in zip(self.split(rest), self.words, strict=True)], 1).astype(np.uint8)

    def decoded(self, codes: np.ndarray) -> np.ndarray:
        return np.concatenate([w[codes[:, i]] for i, w in enumerate(self.words)], 1)

    def distances(self, rest: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Squared distance of each row of `rest` to each coded vector, from tables."""
        total = np.zeros((len(rest), len(codes)), np.float32)
        for i, (x, w) in enumerate(zip(self.split(rest), self.words, strict=True)):
            table = (x**2).sum(1)[:, None] - 2 * x @ w.T + (w**2).sum(1)
            total += table.astype(np.float32)[:, codes[:, i]]
        return total


def _forest(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Links (id, smallest id of its part) that connect what `linked` (a x b) connects."""
    ids = np.union1d(a, b)
    at, bt = np.searchsorted(ids, a), np.searchsorted(ids, b)
    i, j = np.nonzero(linked)
    i, j = at[i], bt[j]
    root = np.arange(len(ids))
    while True:
        least = np.minimum(root[i], root[j])
        after = root.copy()
        for k in (i, j, root[i], root[j]):
            np.minimum.at(after, k, least)
        after = after[after]
        if (after == root).all():
            break
        root = after
    moved = np.flatnonzero(root != np.arange(len(ids)))
    return list(zip(ids[moved].tolist(), ids[root[moved]].tolist(), strict=True))


def near_vectors(vectors: DataFrame, least: float = 0.9, probes: int = 16, n_lists: int = 256,
                 sample: int = 20_000) -> DataFrame:
    """Links between vectors whose cosine is at least `least`, and their components.

    `vectors` needs vec_id and embedding (an array of numbers); other columns are ignored.
    Returns one row per row of `vectors`: vec_id, n_links (other vectors found to link with
    it), component_id (the smallest vec_id it reaches, itself included) and kept (whether
    that is itself). A vector that is null, empty or zero, or holds null or non-finite
    numbers, links with nothing, and so do vectors of different lengths. Repeated rows link
    with each other. The index is fitted on about `sample` vectors, chosen by a hash, and
    holds all. It has at least `n_lists` lists, and a query looks into at least `probes`.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate(numbers, F.lit(0.0), lambda a, x: a + x * x))
    usable = keep(vectors.select(F.monotonically_increasing_id().alias("row"), "vec_id", numbers.alias("v"), norm.alias("norm")))
    valid = usable.where("norm > 0 and norm < double('infinity') and not isnan(norm)")
    unit = keep(valid.select("row", F.size("v").alias("width"), F.transform("v", lambda x: x / F.col("norm")).alias("v"))
                .withColumns({"h1": F.xxhash64("v"), "h2": F.xxhash64(F.lit(1), "v")}))
    copies = keep(unit.groupBy("h1", "h2").agg(F.min("row").alias("first"), F.count("*").alias("n")))
    distinct = keep(unit.select("row", "width", "v").join(copies.select(F.col("first").alias("row"), "n"), "row"))

    links = distinct.select("row", F.lit(0).cast("long").alias("n_links")).limit(0)
    edges = links.select(F.col("row").alias("a"), F.col("row").alias("b"))
    for width, n in distinct.groupBy("width").count().orderBy("width").collect():  # one, but for damaged tables
        found = keep(_block_links(distinct.where(F.col("width") == width), n, least, probes, n_lists, sample))
        links = links.union(found.where("b is null").select(F.col("a").alias("row"), "n_links"))
        edges = edges.union(found.where("b is not null").select("a", "b"))
    counts = links.groupBy(F.col("row").alias("first")).agg(F.sum("n_links").alias("n_links"))
    parts = components(edges).withColumnRenamed("id", "first")
    groups = (copies.join(parts, "first", "left").join(counts, "first", "left")
              .select("h1", "h2", F.coalesce("root", "first").alias("root"),
                      (F.coalesce("n_links", F.lit(0)) + F.col("n") - 1).alias("n_links")))
    placed = unit.select("row", "h1", "h2").join(groups, ["h1", "h2"]).select("row", "root", "n_links")
    known = keep(usable.select("row", "vec_id").join(placed, "row", "left").withColumn("root", F.coalesce("root", "row")))
    names = keep(known.groupBy("root").agg(F.min("vec_id").alias("component_id")))
    return (known.join(names, "root")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id",
                    F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")))


def _sampled(unit: DataFrame, share: float) -> DataFrame:
    return unit.where(F.pmod(F.xxhash64("v"), F.lit(1 << 30)) < int(min(1.0, share) * (1 << 30)))


def _fitted(unit: DataFrame, n: int, n_lists: int, sample: int) -> tuple[Quantiser, np.ndarray]:
    """An index for `n` different vectors, and the vectors it was fitted on.

    One sample gives the first lists. If the table needs more, each is split by a larger
    sample, in one task per list, and only the new centroids come back.
    """
    picked = _sampled(unit, sample / n).orderBy("row").select("v").collect() or unit.limit(1).select("v").collect()
    x = np.array([r[0] for r in picked])
    lists = _centres(x, max(1, min(n_lists, len(x) // 8)))
    wanted = math.ceil(math.sqrt(n))
    if wanted > n_lists:
        def home(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                if len(rows):
                    yield pd.DataFrame({"home": _nearest(np.stack(rows["v"]), lists)[:, 0], "v": rows["v"]})

        def split(rows: pd.DataFrame) -> pd.DataFrame:
            members = np.stack(rows["v"])
            parts = np.array_split(members, -(-len(members) // BLOCK))
            return pd.DataFrame({"v": [c for part in parts for c in _centres(part, -(-len(part) // PER_LIST))]})

        finer = (_sampled(unit, PER_LIST * wanted / n).select("v").mapInPandas(home, "home int, v array<double>")
                 .groupBy("home").applyInPandas(split, "v array<double>").collect())
        lists = np.array([r[0] for r in finer]) if finer else lists
    return Quantiser.fit(x, lists), x


def _probes(unit: DataFrame, asked: np.ndarray, lists: np.ndarray, least: float, recall: float = 0.999) -> int:
    """Number of nearest lists that hold a `recall` share of the links of the vectors `asked`,
    by comparing these with every vector of the table. Each of them counts alike."""
    order = ((lists**2).sum(1) - 2 * asked @ lists.T).argsort(1).argsort(1)

    def ranks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                x = np.stack(rows["v"])
                i, j = np.nonzero(asked @ x.T >= least)
                yield (pd.DataFrame({"query": i, "rank": order[i, _nearest(x, lists)[j, 0]]})
                       .value_counts().rename("n").reset_index())

    found = (unit.select("v").mapInPandas(ranks, "query int, rank int, n long")
             .groupBy("query", "rank").agg(F.sum("n").alias("n")).toPandas())
    if found.empty:
        return 1
    share = (found["n"] / found.groupby("query")["n"].transform("sum")).groupby(found["rank"]).sum().sort_index().cumsum()
    return int(share.index[(share >= recall * share.iloc[-1]).to_numpy().argmax()]) + 1


def _block_links(unit: DataFrame, n: int, least: float, probes: int, n_lists: int, sample: int) -> DataFrame:
    """Rows (a, null, links of a) and links (a, b, null) among different unit vectors (row, v, n)
    of one length, `n` being the number of rows that hold the vector."""
    index, known = _fitted(unit, n, n_lists, sample)
    probes = max(probes, _probes(unit, known[:QUERIES], index.lists, least))
    reach = (np.sqrt(2 - 2 * least) + index.error) ** 2

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                x = np.stack(rows["v"])
                home = _nearest(x, index.lists)[:, 0]
                codes = index.codes(x - index.lists[home])
                yield pd.DataFrame({"row": rows["row"], "v": rows["v"], "n": rows["n"], "home": home,
                                    "code": [c.tobytes() for c in codes], "near": list(_nearest(x, index.lists, probes))})

    coded = keep(unit.select("row", "v", "n").mapInPandas(assign, "row long, v array<double>, n long, home int, code binary, near array<int>"))
    asked = coded.select("row", "v", "n", F.lit(None).cast("binary").alias("code"), F.explode("near").alias("list"))
    # blocks of each list and of its queries: one row per list
    blocks = F.broadcast(keep(
        coded.groupBy(F.col("home").alias("list")).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("wide"))
        .join(asked.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("deep")), "list")))
    spread = F.xxhash64("row")
    stored = (coded.select("row", "v", "n", "code", F.col("home").alias("list")).join(blocks, "list")
              .withColumn("item", F.pmod(spread, "wide").cast("int"))
              .withColumn("query", F.explode(F.sequence(F.lit(0), F.col("deep") - 1))))
    queries = (asked.join(blocks, "list")
               .withColumn("query", F.pmod(spread, "deep").cast("int"))
               .withColumn("item", F.explode(F.sequence(F.lit(0), F.col("wide") - 1))))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        is_query = rows["code"].isna().to_numpy()
        x, ids = np.stack(rows["v"]), rows["row"].to_numpy()
        q, qid, y, yid = x[is_query], ids[is_query], x[~is_query], ids[~is_query]
        if not len(q) or not len(y):
            return pd.DataFrame({"a": [], "b": [], "n_links": []})
        codes = np.frombuffer(b"".join(rows["code"][~is_query]), np.uint8).reshape(len(y), -1)
        close = index.distances(q - index.lists[rows["list"].iloc[0]], codes) <= reach
        close &= qid[:, None] != yid
        some, others = close.any(1), close.any(0)
        linked = close[np.ix_(some, others)] & (q[some] @ y[others].T >= least)
        n_links, forest = linked @ rows["n"].to_numpy()[~is_query][others], _forest(linked, qid[some], yid[others])
        counted = n_links > 0
        return pd.DataFrame({"a": [*qid[some][counted], *(a for a, _ in forest)],
                             "b": pd.array([None] * int(counted.sum()) + [b for _, b in forest], "Int64"),
                             "n_links": pd.array([*n_links[counted].tolist()] + [None] * len(forest), "Int64")})

    return (stored.unionByName(queries).groupBy("list", "query", "item")
            .applyInPandas(compare, "a long, b long, n_links long"))
