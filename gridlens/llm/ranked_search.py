"""Exact ranked search: the best documents for each query text, by weighted words.

Documents are sparse vectors over the words that the queries ask for, with one
integer for each word, and a score is their inner product with the query's word
counts.  Each task arranges its documents in ball trees, block by block.  No
document of a ball can score more than its centre does plus the radius times the
length of the query, so whole subtrees are left out, best first, once a query has
enough better documents.  Bounds are rounded up by more than floating-point error
can amount to; the documents that remain are scored in integers.

Queries are sent to the tasks in blocks of bounded size; more of them take more
passes, not more memory.  A text that is null or has no words matches nothing.
Each row counts as a document of its own, also when ids repeat; of equal scores,
the smaller id ranks higher, and rows without an id come last.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.workers import prepare_workers
from gridlens.session import fresh_dir

#: Characters of query text searched for in one pass over the documents.
QUERY_CHARS = 500_000
#: Word counts gathered for one ball tree (about 50 bytes each), and documents in one of its leaves.
TREE_WORDS, LEAF = 1_000_000, 64
#: ASCII capitals become small letters and ASCII signs spaces; digits and all other characters are parts of words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_FOLD).split()


class Rows:
    """Sparse rows: ``words`` and ``values`` of row i from ``at[i]`` to ``at[i + 1]``; no row is empty."""

    def __init__(self, sizes: np.ndarray, words: np.ndarray, values: np.ndarray):
        self.at, self.words, self.values = np.concatenate([[0], np.cumsum(sizes)]), words, values

    def __len__(self) -> int:
        return len(self.at) - 1

    def take(self, rows: np.ndarray) -> Rows:
        sizes = np.diff(self.at)[rows]
        places = np.repeat(self.at[rows] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return Rows(sizes, self.words[places], self.values[places])

    def dot(self, dense: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.values * dense[self.words], self.at[:-1])

    def squares(self) -> np.ndarray:
        return np.add.reduceat(self.values.astype(float) ** 2, self.at[:-1])

    def dense(self, row: int, n_words: int) -> np.ndarray:
        out, own = np.zeros(n_words), slice(self.at[row], self.at[row + 1])
        out[self.words[own]] = self.values[own]
        return out


class BallTree:
    """Documents split into balls, with the highest score that each query can reach in each ball."""

    def __init__(self, docs: Rows, queries: Rows, n_words: int):
        self.bounds, self.children, self.leaves, self.rows = [], [], [], []
        self.queries, self.n_words = queries, n_words
        self.lengths = np.sqrt(queries.squares())
        self._grow(docs, np.arange(len(docs)))

    def _grow(self, docs: Rows, rows: np.ndarray) -> int:
        node = len(self.bounds)
        centre = np.bincount(docs.words, docs.values, self.n_words) / len(docs)
        squares, middle = docs.squares(), centre @ centre
        away = squares - 2 * docs.dot(centre) + middle
        # The differences of large sums may be off by their rounding; a billionth of the sums is far more than that.
        radius = math.sqrt(max(0.0, away.max()) + 1e-9 * (squares.max() + middle))
        self.bounds.append((self.queries.dot(centre) + radius * self.lengths) * (1 + 1e-9))
        self.children.append(None)
        self.leaves.append(None)
        self.rows.append(None)
        if len(docs) <= LEAF:
            self.leaves[node], self.rows[node] = docs, rows
            return node
        # Split halfway along the line between a document at the rim and the one farthest from it.
        line = docs.dense(away.argmax(), self.n_words)
        line = docs.dense((squares - 2 * docs.dot(line)).argmax(), self.n_words) - line
        order = np.argsort(docs.dot(line), kind="stable")
        self.children[node] = [self._grow(docs.take(half), rows[half]) for half in np.array_split(order, 2)]
        return node

    def search(self, query: int, counts: np.ndarray, best: Best) -> None:
        """Offer ``best`` every document that can be among the best of a query, whose word counts are ``counts``."""
        todo = [(-self.bounds[0][query], 0)]
        while todo and -todo[0][0] >= best.least:
            node = heappop(todo)[1]
            if self.leaves[node] is None:
                for child in self.children[node]:
                    heappush(todo, (-self.bounds[child][query], child))
                continue
            scores = self.leaves[node].dot(counts)
            found = np.flatnonzero(scores >= best.least)
            best.offer(scores[found], self.rows[node][found])


class Best:
    """The ``k`` highest scores of a query so far; of equal ones, those with the smallest ids."""

    def __init__(self, k: int):
        self.k, self.least, self.kept, self.ids = k, 1, [], None

    def offer(self, scores: np.ndarray, rows: np.ndarray) -> None:
        if len(scores):
            new = ((-score, self.ids[row] is None, self.ids[row]) for score, row in zip(scores.tolist(), rows.tolist()))
            # Rows without an id all look alike, so their order doesn't matter.
            self.kept = sorted(chain(self.kept, new), key=lambda x: x[:2] if x[1] else x)[:self.k]
            if len(self.kept) == self.k:
                self.least = -self.kept[-1][0]


def _lists(rows: list, kind: type) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.fromiter(chain.from_iterable(rows), kind, ends[-1]))


def _counted(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``id``, the number of words ``n``, and the number (``words``) and count (``counts``) of each word asked for."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(texts: pa.Array) -> pa.Array:
        numbers, total, found = shared.value, [], []
        for text in texts:
            every = words(text.as_py())
            total.append(len(every))
            found.append({numbers[w]: n for w, n in Counter(every).items() if w in numbers})
        return pa.StructArray.from_arrays(
            [pa.array(total, pa.int64()), _lists(found, np.int32), _lists([x.values() for x in found], np.int64)], ["n", "words", "counts"])

    read = F.arrow_udf(count, "n long, words array<int>, counts array<long>").asNondeterministic()
    return docs.select("id", read(F.col("text").cast("binary")).alias("found")).select("id", "found.*")


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches, put together as long as one ball tree can take them."""
    held, size = [], 0
    for batch in batches:
        own = len(batch["words"].flatten())
        if held and size + own > TREE_WORDS:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
        held.append(batch)
        size += own
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _pass(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best documents of each query; all queries are held at once."""
    spark = docs.sparkSession
    texts = [(row["item"], Counter(words(row["text"]))) for row in queries.collect()]
    texts = [(item, asked) for item, asked in texts if asked]
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(asked for _, asked in texts)))}
    path = fresh_dir(spark, "search")
    _counted(docs, vocabulary).write.parquet(path)
    rows = spark.read.parquet(path)
    n_docs, n_words = rows.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    holding = dict(map(tuple, rows.select(F.explode("words").alias("word")).groupBy("word").count().collect()))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(vocabulary))], np.int64)
    asked = Rows(np.array([len(x) for _, x in texts], np.int64), np.array([vocabulary[w] for _, x in texts for w in x], np.int32),
                 np.array([n for _, x in texts for n in x.values()], np.int64))
    shared = spark.sparkContext.broadcast((weights, asked))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, asked = shared.value
        best, query_counts, kind = [Best(k) for _ in range(len(asked))], np.zeros(len(weights), np.int64), None
        for block in _blocks(batches):
            ids, kind = block["id"].to_pylist(), block.schema.field("id").type
            lists, counts = block["words"].chunk(0), block["counts"].chunk(0).flatten().to_numpy()
            sizes, numbers = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
            length = 75 + 25 * block["n"].to_numpy() * n_docs // n_words
            values = weights[numbers] * (1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(length, sizes)))
            tree = BallTree(Rows(sizes, numbers, values), asked, len(weights))
            for query, own in enumerate(best):
                place = slice(asked.at[query], asked.at[query + 1])
                query_counts[asked.words[place]] = asked.values[place]
                own.ids = ids
                tree.search(query, query_counts, own)
                query_counts[asked.words[place]] = 0
        for query, own in enumerate(best):
            if own.kept:
                yield pa.RecordBatch.from_arrays([pa.array([query] * len(own.kept), pa.int32()), pa.array([x[2] for x in own.kept], kind),
                                                  pa.array([-x[0] for x in own.kept], pa.int64())], ["query", "id", "score"])

    id_type = docs.schema["id"].dataType.simpleString()
    found = rows.where("size(words) > 0").mapInArrow(search, f"query int, id {id_type}, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    item = queries.schema["item"].dataType.simpleString()
    items = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(texts)], f"query int, item {item}")
    return found.join(F.broadcast(items), "query").select("item", "rank", "id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """Up to ``k`` documents for each query: ``query_id_col``, ``rank`` from 1, ``id_col`` and ``score``, which is above 0.

    Rare words count more, further repeats of a word count less and less, and so do words
    of documents longer than the mean.  Repeated rows of ``queries`` count once.
    """
    prepare_workers(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    queries = queries.select(F.col(query_id_col).alias("item"), F.col(query_text_col).alias("text")).distinct()
    queries = queries.withColumn("text", F.col("text").cast("binary"))
    size = queries.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = size // QUERY_CHARS + 1
    parts = [_pass(docs, queries.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block), k) for block in range(blocks)]
    return reduce(DataFrame.union, parts).select(F.col("item").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")
