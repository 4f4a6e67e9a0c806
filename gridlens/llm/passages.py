"""Passages that repeat across documents, from a sparse suffix array.

Of all suffixes of all texts, only those are kept that begin at a minimiser: the
smallest hash of ``GRAM`` words within ``GRAM`` neighbouring positions.  The choice
depends on the words alone, so a passage of twice that length has a suffix in
common wherever it stands.  The suffixes are sorted over the whole cluster, which
brings equal minimisers together and spreads a very frequent one over many tasks.
Those with the same minimiser are compared in every stretch of ``SHORTEST`` words
around it, so none is lost to others that go on alike on one side only.  Where a
minimiser may continue in another task, one comparison over the whole cluster
follows.  Matches that touch join to longer passages.

Words are separated by white space, and ASCII capitals are folded.  Null, empty
and short texts hold no passage.  A text that repeats only itself is no match, nor
are rows with the same id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gridlens.llm.workers import prepare_workers
from gridlens.session import shared_dir

#: Words of a minimiser, positions it is chosen from, and words compared on each side of it.
GRAM = 25
#: Shortest passage: any two of this length have a minimiser in common.
SHORTEST = 2 * GRAM
_BASE = 0x9E3779B97F4A7C15
#: Bytes of each stretch's hash, of the eight that it has.
_SHORT = 6
_KEY_BYTES = 8 + _SHORT * (GRAM + 1)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the rolling hash's base and of its inverse, modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(n, base, np.uint64)
        factors[:1] = 1
        both.append(np.multiply.accumulate(factors))
    return tuple(both)


def suffixes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Word positions of the kept suffixes, and the key of each.

    A key holds the minimiser's hash, then 48 bits of the hash of each stretch of ``SHORTEST`` words around it, the one
    that begins with it first.  Stretches that the text has no room for are zero.
    """
    words = text.lower().split()
    n = len(words)
    if n < SHORTEST:
        return np.empty(0, np.int64), np.empty((0, _KEY_BYTES), np.uint8)
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, n)
    up, down = _powers(n)
    sums = np.concatenate((np.zeros(1, np.uint64), np.add.accumulate(hashes * up)))
    grams = (sums[GRAM:] - sums[:-GRAM]) * down[:n - GRAM + 1]
    grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    at = np.unique(sliding_window_view(grams, GRAM).argmin(axis=1) + np.arange(n - 2 * GRAM + 2))
    whole = (sums[SHORTEST:] - sums[:-SHORTEST]) * down[:n - SHORTEST + 1]
    whole = (whole ^ (whole >> np.uint64(32))) * np.uint64(0x94D049BB133111EB) | np.uint64(1 << 63)
    start = at[:, None] - np.arange(GRAM + 1)
    fits = (start >= 0) & (start < len(whole))
    around = np.where(fits, whole[np.where(fits, start, 0)], np.uint64(0)).astype("<u8")
    short = np.ascontiguousarray(around).view(np.uint8).reshape(len(at), -1, 8)[:, :, -_SHORT:]
    return at, np.concatenate([grams[at].copy().view(np.uint8).reshape(len(at), 8), short.reshape(len(at), -1)], axis=1)


def matches(keys: np.ndarray, docs: np.ndarray, at: np.ndarray, parted: np.ndarray) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
    """Compare all stretches of ``SHORTEST`` words around the minimisers of suffixes.

    Returns the matches (document, first word, word after the last, a document that shares it), and the stretches that
    suffixes in other places may share (document, first word, hash): of the ``parted`` ones, those without a match here
    and two of each group with one.
    """
    order = np.argsort(docs, kind="stable")
    keys, docs, at, parted = keys[order], docs[order], at[order], parted[order]
    grams = keys[:, :8].copy().view(np.uint64).ravel()
    stretches = np.zeros((len(docs), GRAM + 1, 8), np.uint8)
    stretches[:, :, -_SHORT:] = keys[:, 8:].reshape(len(docs), GRAM + 1, _SHORT)
    stretches = stretches.view("<u8")[:, :, 0]
    first, last = np.full(len(docs), -1), np.full(len(docs), -1)
    others, rest = [np.zeros(len(docs), np.int64) for _ in range(2)], []
    for before in range(GRAM + 1):
        # The minimiser and the stretch around it together tell whether two stretches are the same.
        hashes = stretches[:, before] ^ (grams >> np.uint64(1))
        rows = np.flatnonzero(stretches[:, before])
        rows = rows[np.argsort(hashes[rows], kind="stable")]
        new = np.ones(len(rows), bool)
        new[1:] = hashes[rows[1:]] != hashes[rows[:-1]]
        starts, group = np.flatnonzero(new), np.cumsum(new) - 1
        ends = np.append(starts[1:], len(rows))[:len(starts)] - 1
        low, high = docs[rows[starts]][group], docs[rows[ends]][group]
        found = low != high
        i, other = rows[found], np.where(docs[rows] == low, high, low)[found]
        fresh = last[i] < 0
        last[i[fresh]], others[0][i[fresh]] = at[i[fresh]] + SHORTEST - before, other[fresh]
        first[i], others[1][i] = at[i] - before, other
        sent = ~found
        sent[starts] = sent[ends] = True
        i = rows[sent & parted[rows]]
        rest.append((docs[i], at[i] - before, hashes[i]))
    found = np.flatnonzero(last >= 0)
    more = found[others[0][found] != others[1][found]]
    pairs = ((docs[found], docs[more]), (first[found], first[more]), (last[found], first[more] + SHORTEST), (others[0][found], others[1][more]))
    return tuple(map(np.concatenate, pairs)), tuple(map(np.concatenate, zip(*rest)))


_SUFFIX = pa.schema([("key", pa.binary()), ("id", pa.int64()), ("at", pa.int32())])
_MATCH = pa.schema([("id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("other", pa.int64()), ("stretch", pa.int64())])
_MATCH_DDL = "id long, start int, end int, other long, stretch long"


def _cut(batches):
    for batch in batches:
        ids = batch.column("id").to_pylist()
        for first in range(0, len(ids), 256):
            found = [(i, *suffixes(t.as_py() or b"")) for i, t in zip(ids[first:first + 256], batch.column("text")[first:first + 256])]
            keys = np.concatenate([k for _, _, k in found])
            data = pa.FixedSizeBinaryArray.from_buffers(pa.binary(_KEY_BYTES), len(keys), [None, pa.py_buffer(keys)])
            yield pa.RecordBatch.from_arrays([data.cast(pa.binary()), pa.array(np.repeat([i for i, _, _ in found], [len(a) for _, a, _ in found]), pa.int64()),
                                              pa.array(np.concatenate([a for _, a, _ in found]), pa.int32())], schema=_SUFFIX)


def _compare(batches):
    table = pa.Table.from_batches(batches, schema=_SUFFIX).combine_chunks()
    n = len(table)
    if not n:
        return
    keys = np.frombuffer(b"".join(table["key"].to_pylist()), np.uint8).reshape(n, _KEY_BYTES)
    docs, at = table["id"].to_numpy(), table["at"].to_numpy().astype(np.int64)
    hashes = keys[:, :8].copy().view(np.uint64).ravel()
    starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    # The first and the last minimiser may have more suffixes in other partitions.
    parted = (hashes == hashes[0]) | (hashes == hashes[-1])
    several = np.minimum.reduceat(docs, starts) != np.maximum.reduceat(docs, starts)
    kept = np.flatnonzero(parted | np.repeat(several, np.diff(np.append(starts, n))))
    (ids, start, end, other), (alone, at, stretch) = matches(keys[kept], docs[kept], at[kept], parted[kept])
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(start, pa.int32()), pa.array(end, pa.int32()), pa.array(other),
                                      pa.nulls(len(ids), pa.int64())], schema=_MATCH)
    yield pa.RecordBatch.from_arrays([pa.array(alone), pa.array(at, pa.int32()), pa.array(at + SHORTEST, pa.int32()),
                                      pa.nulls(len(alone), pa.int64()), pa.array(stretch.view(np.int64))], schema=_MATCH)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents with passages of ``SHORTEST`` words or more that another document has as well.

    Returns ``id_col``, the ``passages`` (``start`` and ``end`` word) and ``others``: for each stretch a document that shares it.
    """
    shared_dir(docs.sparkSession)
    prepare_workers(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).where("id is not null")
    kept = texts.mapInArrow(_cut, "key binary, id long, at int")
    found = kept.repartitionByRange("key", "id").sortWithinPartitions("key", "id").mapInArrow(_compare, _MATCH_DDL).checkpoint()
    # Each partition sends few rows of a stretch, however many documents share it.
    same = Window.partitionBy("stretch")
    parted = found.where("stretch is not null").withColumn("low", F.min("id").over(same)).withColumn("high", F.max("id").over(same))
    parted = parted.where("low <> high").withColumn("other", F.when(F.col("id") == F.col("low"), F.col("high")).otherwise(F.col("low")))
    found = found.where("stretch is null").select("id", "start", "end", "other").union(parted.select("id", "start", "end", "other"))
    order = Window.partitionBy("id").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    found = found.withColumn("fresh", (F.col("start") > F.coalesce(reached, F.lit(-1))).cast("int"))
    found = found.withColumn("passage", F.sum("fresh").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    passages = found.groupBy("id", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.collect_set("other").alias("others"))
    return passages.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("passages"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("others")))).alias("others")).withColumnRenamed("id", id_col)
