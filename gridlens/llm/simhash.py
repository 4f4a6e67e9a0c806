"""SimHash fingerprints and near-duplicate groups by Hamming distance.

Fingerprints are searched with a hierarchical index in Gray order.  Two
fingerprints that differ in at most ``d`` bits agree on one of ``d + 1`` blocks
of bits, so every fingerprint is entered once per block, rotated to put that
block in front.  Entries are sorted by Gray rank over the whole cluster, which
lays similar bit patterns side by side however many share a block.  In each
partition, upper nodes hold the bits that all entries below them share, and a
pair of nodes is dropped with everything below it as soon as those bits differ
too often.  Blocks that continue in another partition are compared node by node
afterwards.

A null or wordless text has fingerprint 0 and is linked like any other.  Equal
texts have equal fingerprints; repeated ids count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gridlens.llm.components import connected_components
from gridlens.llm.workers import prepare_workers
from gridlens.session import shared_dir

SEED = 42
#: Children of an index node, and the most entries compared with each other at once across partitions.
FAN, LEAF = 16, 1024
#: For each byte, its eight bits as eight counters in one integer.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").copy().view(np.uint64).ravel()


def fingerprint(text: bytes, width: int = 3) -> int:
    """SimHash of the word shingles of a text, with ASCII capitals folded."""
    words = text.lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - width + 1)
    ends = list(accumulate(len(w) + 1 for w in words))
    shingles = [joined[a:b - 1] for a, b in zip([0, *ends], ends[min(width, len(words)) - 1:])]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    # Counters hold up to 255, so at most that many hashes are added before they are spread out.
    sums = np.add.reduceat(_SPREAD[hashes.view(np.uint8).reshape(-1, 8)], np.arange(0, n, 255), axis=0)
    bits = sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64) * 2 > n
    return int(np.packbits(bits, bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, width: int = 3) -> Column:
    """SimHash of a text column as a long."""
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py() or b"", width) for t in texts], pa.int64())

    return F.arrow_udf(of, "long")(text.cast("binary"))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class Forest:
    """Groups of linked positions, each known by its smallest member."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, i: np.ndarray, j: np.ndarray) -> None:
        while len(i):
            a, b = self.root[i], self.root[j]
            apart = a != b
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


def near_pairs(codes: np.ndarray, blocks: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions with the same block whose codes differ in at most ``distance`` bits.

    ``codes`` are in Gray order and ``blocks``, the number of each code's block, ascends.
    """
    n = len(codes)
    levels = [(codes, np.full(n, ~np.uint64(0)), blocks, blocks)]
    while len(levels[-1][0]) > FAN:
        shared, mask, first, last = levels[-1]
        at = np.arange(0, len(shared), FAN)
        every, some = np.bitwise_and.reduceat(shared & mask, at), np.bitwise_or.reduceat(shared & mask, at)
        levels.append((every, np.bitwise_and.reduceat(mask, at) & ~(every ^ some), first[at], np.maximum.reduceat(last, at)))
    top = np.arange(len(levels[-1][0]))
    todo = [(len(levels) - 1, *(x.ravel() for x in np.meshgrid(top, top, indexing="ij")))]
    while todo:
        k, i, j = todo.pop()
        shared, mask, first, last = levels[k]
        here = (i <= j) if k else (i < j)
        i, j = i[here], j[here]
        near = (last[i] >= first[j]) & (np.bitwise_count((shared[i] ^ shared[j]) & mask[i] & mask[j]) <= distance)
        i, j = i[near], j[near]
        if not k:
            yield i, j
            continue
        below = len(levels[k - 1][0])
        for at in range(0, len(i), 4096):
            a = (i[at:at + 4096, None] * FAN + np.arange(FAN))[:, :, None]
            b = (j[at:at + 4096, None] * FAN + np.arange(FAN))[:, None, :]
            a, b = (x.ravel() for x in np.broadcast_arrays(a, b))
            inside = (a < below) & (b < below)
            todo.append((k - 1, a[inside], b[inside]))


_ENTRY = pa.schema([("block", pa.int32()), ("rank", pa.int64()), ("code", pa.int64()), ("id", pa.int64())])
_FOUND = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("block", pa.int32()), ("front", pa.int64()), ("source", pa.int64()),
                    ("shared", pa.int64()), ("mask", pa.int64()), ("codes", pa.list_(pa.int64())), ("ids", pa.list_(pa.int64()))])
_FOUND_DDL = ("a long, b long, block int, front long, source long, shared long, mask long, codes array<long>, ids array<long>")


def _links(ids: np.ndarray, forest: Forest) -> list[dict]:
    moved = np.flatnonzero(forest.root != np.arange(len(ids)))
    return [{"a": a, "b": b} for a, b in zip(ids[moved].tolist(), ids[forest.root[moved]].tolist())]


def linked_fingerprints(codes: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all ids whose codes differ in at most ``distance`` bits.

    ``codes`` has distinct longs ``code``, each with an ``id``.  Chains of links
    stand for the pairs inside a group, so a dense group costs a link an entry.
    """
    spark = codes.sparkSession
    shared_dir(spark)
    prepare_workers(spark)
    starts = [64 * i // (distance + 1) for i in range(distance + 1)]
    widths = [b - a for a, b in zip(starts, [*starts[1:], 64])]

    def turned(code: np.ndarray, k: int) -> np.ndarray:
        left = np.uint64(starts[k])
        return (code << left) | (code >> (np.uint64(64) - left)) if starts[k] else code

    def enter(batches):
        for batch in batches:
            code, ids = (np.asarray(batch.column(x)) for x in ("code", "id"))
            for k in range(distance + 1):
                rank = gray_rank(turned(code.view(np.uint64), k)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), k, np.int32)), rank, code, ids], schema=_ENTRY)

    def search(batches):
        table = pa.Table.from_batches(batches, schema=_ENTRY)
        block, rank, code, ids = (table.column(x).to_numpy() for x in _ENTRY.names)
        order = np.lexsort((rank, block))
        block, rank, code, ids = block[order], rank[order], code[order].view(np.uint64), ids[order]
        front = rank >> (64 - np.array(widths))[block]
        new = np.ones(len(rank), bool)
        new[1:] = (block[1:] != block[:-1]) | (front[1:] != front[:-1])
        number = np.cumsum(new)
        forest = Forest(len(ids))
        for i, j in near_pairs(code, number, distance):
            forest.link(i, j)
        rows = _links(ids, forest)
        if len(ids):  # the first and last block may go on in other partitions
            source = TaskContext.get().partitionId()
            for k in {1, int(number[-1])}:
                own = np.flatnonzero(number == k)
                for at in range(0, len(own), LEAF):
                    part = own[at:at + LEAF]
                    every, some = np.bitwise_and.reduce(code[part]), np.bitwise_or.reduce(code[part])
                    rows.append({"block": int(block[own[0]]), "front": int(front[own[0]]), "source": source,
                                 "shared": int(every.view(np.int64)), "mask": int((~(every ^ some)).view(np.int64)),
                                 "codes": code[part].view(np.int64), "ids": ids[part]})
        for at in range(0, len(rows), 10_000):
            yield pa.RecordBatch.from_pylist(rows[at:at + 10_000], schema=_FOUND)

    def compare(batches):
        for batch in batches:
            for row in batch.to_pylist():
                left, right = (np.array(row[x], np.int64).view(np.uint64) for x in ("codes", "other_codes"))
                ids = np.array(row["ids"] + row["other_ids"], np.int64)
                i, j = np.nonzero(np.bitwise_count(left[:, None] ^ right) <= distance)
                forest = Forest(len(ids))
                forest.link(i, j + len(left))
                yield pa.RecordBatch.from_pylist(_links(ids, forest), schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    entries = codes.select("code", "id").mapInArrow(enter, "block int, rank long, code long, id long")
    found = entries.repartitionByRange("block", "rank").mapInArrow(search, _FOUND_DDL).checkpoint()
    leaves = found.where("codes is not null").drop("a", "b")
    others = leaves.select("block", "front", *(F.col(x).alias(f"other_{x}") for x in ("source", "shared", "mask", "codes", "ids")))
    pairs = leaves.join(others, ["block", "front"]).where("source < other_source").where(
        F.bit_count(F.col("shared").bitwiseXOR(F.col("other_shared")).bitwiseAND(F.col("mask")).bitwiseAND(F.col("other_mask"))) <= distance)
    across = pairs.select("codes", "ids", "other_codes", "other_ids").repartition(spark.sparkContext.defaultParallelism * 4)
    return found.where("a is not null").select("a", "b").union(across.mapInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3,
                    distance: int = 2) -> DataFrame:
    """``id_col``, its ``fingerprint`` and ``component``, the smallest id reachable over links of ``distance`` bits."""
    shared_dir(docs.sparkSession)
    prepare_workers(docs.sparkSession)
    marked = docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), width).alias("code")).checkpoint()
    codes = marked.groupBy("code").agg(F.min("id").alias("id")).where("id is not null").checkpoint()
    groups = connected_components(linked_fingerprints(codes, distance))
    codes = codes.join(groups, codes["id"] == groups["node"], "left").select(
        "code", F.coalesce("component", "id").alias("component")).checkpoint()
    return marked.join(codes, "code", "left").select(
        F.col("id").alias(id_col), F.col("code").alias("fingerprint"), "component")
