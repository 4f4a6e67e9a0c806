"""Near-duplicate embeddings through an inverted multi-index.

Each half of the unit vectors has a codebook of its own; a pair of codewords is
a cell of the product grid, and every vector lies in the cell of its nearest
codewords.  A search walks the grid in order of the least distance at which a
cell can hold anything (multi-sequence traversal) and stops at the distance within
which the target recall is reached; with a recall of one, that is the distance of
the wanted similarity itself, and no link can be missed.  What a search meets is
verified in double precision.  Tables of a few thousand vectors lie in one cell, so
that all links are found there.

Only vectors with the same label are compared.  A null label, and a vector that
is null, empty, zero or holds a null or non-finite component, links with
nothing.  Copies are searched once and counted as often as they occur.  Crowded
cells are split into blocks, and a block returns counts and one link per vector,
never its pairs.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.components import connected_components
from gridlens.llm.workers import prepare_workers
from gridlens.session import shared_dir

#: Vectors that the codebooks learn from, vectors a cell should hold, and vectors of a cell in one block.
SAMPLE, CELL, BLOCK = 20_000, 512, 2048


def codebook(points: np.ndarray, size: int, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """``size`` codewords for the rows of ``points`` by k-means."""
    words = points[np.random.default_rng(seed).permutation(len(points))[:size]].copy()
    for _ in range(rounds):
        nearest = distances(points, words).argmin(axis=1)
        for k in np.unique(nearest):
            words[k] = points[nearest == k].mean(axis=0)
    return words


def distances(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each codeword."""
    return np.maximum(0, (points ** 2).sum(1)[:, None] - 2 * points @ words.T + (words ** 2).sum(1))


class MultiIndex:
    """Two codebooks and the walk over their grid."""

    def __init__(self, sample: np.ndarray, size: int):
        self.half = sample.shape[1] // 2
        self.books = [codebook(sample[:, :self.half], size), codebook(sample[:, self.half:], size)]
        self.gaps = [np.sqrt(distances(b, b)) for b in self.books]

    def _bounds(self, half: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Nearest codeword, and for each codeword the squared distance to the region nearest to it."""
        far = distances(half, self.books[k])
        home = far.argmin(axis=1)
        gap = np.maximum(self.gaps[k][home], 1e-12)
        return home, (np.maximum(0, far - far.min(axis=1)[:, None]) / (2 * gap)) ** 2

    def search(self, units: np.ndarray, reach: float) -> tuple[np.ndarray, list[list[int]]]:
        """Home cell of each vector, and the cells that can hold vectors within the squared distance ``reach``."""
        (a, left), (b, right) = self._bounds(units[:, :self.half], 0), self._bounds(units[:, self.half:], 1)
        size = len(self.books[1])
        return a * size + b, [self._walk(x, y, reach, size) for x, y in zip(left, right)]

    def reach(self, units: np.ndarray, similarity: float, recall: float, seed: int = 7) -> float:
        """Squared distance at which a search can stop and still meet the share ``recall`` of vectors at ``similarity``.

        It is measured on partners made for ``units``: each at just that similarity, in a random direction.
        """
        if recall >= 1 or units.shape[1] < 2:
            return 2 - 2 * similarity
        aside = np.random.default_rng(seed).normal(size=units.shape)
        aside -= (aside * units).sum(axis=1, keepdims=True) * units
        aside /= np.linalg.norm(aside, axis=1, keepdims=True)
        partners, bounds = similarity * units + (1 - similarity ** 2) ** 0.5 * aside, np.zeros(len(units))
        for k, half in enumerate((slice(None, self.half), slice(self.half, None))):
            home, _ = self._bounds(partners[:, half], k)
            bounds += self._bounds(units[:, half], k)[1][np.arange(len(units)), home]
        return float(np.quantile(bounds, recall))

    @staticmethod
    def _walk(left: np.ndarray, right: np.ndarray, reach: float, size: int) -> list[int]:
        rows, columns = left.argsort(kind="stable"), right.argsort(kind="stable")
        x, y = left[rows].tolist(), right[columns].tolist()
        queue, cells = [(x[0] + y[0], 0, 0)], []
        while queue:
            bound, i, j = heapq.heappop(queue)
            if bound > reach + 1e-9:
                break
            cells.append(int(rows[i]) * size + int(columns[j]))
            if j + 1 < len(y):
                heapq.heappush(queue, (x[i] + y[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(x):
                heapq.heappush(queue, (x[i + 1] + y[0], i + 1, 0))
        return cells


def units(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length one, in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


_LINKS = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("root", pa.int64())])


def _verify(similarity: float):
    def verify(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        asks = block["asks"].to_numpy(zero_copy_only=False)
        ids, copies, rows = block["id"].to_numpy(), block["copies"].to_numpy(), units(block["vector"].combine_chunks())
        near = rows[asks] @ rows[~asks].T >= similarity
        near &= ids[asks][:, None] != ids[~asks]
        counts = near @ copies[~asks]
        # Each vector takes the smallest id within reach until none changes.
        nodes, place = np.unique(ids, return_inverse=True)
        i, j = np.nonzero(near)
        i, j, root = place[asks][i], place[~asks][j], np.arange(len(nodes))
        while len(i) and (root[i] != root[j]).any():
            low = np.minimum(root[i], root[j])
            np.minimum.at(root, i, low)
            np.minimum.at(root, j, low)
            root = root[root]
        linked = np.zeros(len(nodes), bool)
        linked[i] = linked[j] = True
        n = np.bincount(place[asks], counts, len(nodes)).astype(np.int64)
        return pa.table([nodes[linked], n[linked], nodes[root[linked]]], schema=_LINKS)

    return verify


def near_duplicates(table: DataFrame, similarity: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", recall: float = 0.999) -> DataFrame:
    """``id_col``, its number of direct links ``n_links``, and ``component``, the smallest id it reaches.

    ``recall`` is the share of links at exactly ``similarity`` that a search has to meet; closer ones are met more often.
    """
    spark = table.sparkSession
    shared_dir(spark)
    prepare_workers(spark)
    every = table.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    key = [F.when(usable, F.xxhash64("label", "vector")).alias("key"), F.when(usable, F.hash("label", "vector")).alias("check")]
    copies = every.where(usable).groupBy(*key).agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")).checkpoint()
    links = None
    # Labels are searched apart, so the largest one decides how fine the grid is.
    lengths = copies.groupBy(F.size("vector").alias("length"), "label").count().groupBy("length").agg(F.max("count"))
    for size, n in lengths.collect():
        found = _links(copies.where(F.size("vector") == size), n, similarity, recall)
        links = found if links is None else links.union(found)
    if links is None:
        return every.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    links = links.checkpoint()
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    found = copies.select("key", "check", "id", "copies").join(counts, "id", "left").join(groups, "id", "left").select(
        "key", "check", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")).checkpoint()
    return every.select("id", *key).join(found, ["key", "check"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component", "id").alias("component"))


def _links(copies: DataFrame, n: int, similarity: float, recall: float) -> DataFrame:
    """Counts of near vectors, and links that connect them, for vectors of one length with up to ``n`` of a label."""
    spark = copies.sparkSession
    sample = copies.select("vector", F.xxhash64("id").alias("draw")).orderBy("draw").limit(SAMPLE).toArrow()
    size = int(min(256, max(1, (n / CELL) ** 0.5), len(sample)))
    known = units(sample["vector"].combine_chunks())
    grid = MultiIndex(known, size)
    index, reach = spark.sparkContext.broadcast(grid), grid.reach(known, similarity, recall)

    def places(vectors: pa.Array) -> pa.Array:
        home, visits = index.value.search(units(vectors), reach)
        return pa.StructArray.from_arrays([pa.array(home, pa.int32()), pa.array(visits, pa.list_(pa.int32()))], ["home", "visits"])

    placed = copies.withColumn("at", F.arrow_udf(places, "home int, visits array<int>")("vector")).select(
        "id", "copies", "label", "vector", "at.home", "at.visits").checkpoint()
    members = placed.select("id", "copies", "label", "vector", F.col("home").alias("cell"))
    searches = placed.select("id", "copies", "label", "vector", F.explode("visits").alias("cell"))
    blocks = lambda rows: F.ceil(F.count("*") / BLOCK)
    crowds = members.groupBy("label", "cell").agg(blocks(members).alias("held")).join(
        searches.groupBy("label", "cell").agg(blocks(searches).alias("asked")), ["label", "cell"])
    own = lambda of: F.pmod(F.xxhash64("id"), F.col(of))
    each = lambda of: F.explode(F.sequence(F.lit(0).cast("long"), F.col(of) - 1))
    both = members.join(crowds, ["label", "cell"]).withColumn("a", own("held")).withColumn("b", each("asked")).withColumn("asks", F.lit(False)).union(
        searches.join(crowds, ["label", "cell"]).withColumn("a", each("held")).withColumn("b", own("asked")).withColumn("asks", F.lit(True)))
    return both.groupBy("label", "cell", "a", "b").applyInArrow(_verify(similarity), "id long, n long, root long")
