"""Removing lines that many documents share, kept up to date as documents come and go.

``LineIndex`` stores one reference for each long line and document.  Counting
the live references gives an exact table of shared lines and of the document
that keeps each.  Beside it, one cuckoo filter per shard of the key space tells
quickly whether a line may be shared, so that cleaning a batch moves only such
lines to the exact table.  Cuckoo filters allow deletion: taking documents out
restores the state, and the results, from before they came in.

A line's key is the line without white space at its ends and with ASCII
capitals folded.  A null text is one empty line.  Rows that repeat an id count
as one document and must repeat its text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from gridlens.llm.workers import prepare_workers
from gridlens.session import fresh_dir, shared_dir

SPACE = b" \t\n\r\x0b\x0c"
#: Filters beyond this size stay where they are; the exact table then decides on all long lines.
BROADCAST_BYTES = 64 << 20
SLOTS, MOVES = 4, 500


def line_keys(text: bytes, shortest: int) -> list[tuple[int, bytes, bool]]:
    """Number and key of each line of at least ``shortest`` characters, and whether the key is new in the text."""
    found, seen = [], set()
    for number, line in enumerate(text.lower().split(b"\n")):
        line = line.strip(SPACE)
        if len(line) >= shortest and len(line.decode(errors="replace")) >= shortest:
            key = xxh3_128_digest(line)
            found.append((number, key, key not in seen))
            seen.add(key)
    return found


class Cuckoo:
    """A cuckoo filter over 16-byte keys: two buckets of four 16-bit marks for each key."""

    def __init__(self, keys: int = 0, table: bytes | None = None):
        if table is None:
            self.table = np.zeros((1 << max(2, (keys * 3 // 2 // SLOTS).bit_length()), SLOTS), np.uint16)
        else:
            self.table = np.frombuffer(table, np.uint16).reshape(-1, SLOTS).copy()

    def insert(self, key: bytes) -> bool:
        """False if the filter is too full; it must then be built anew from the exact keys."""
        (mark,), (at,), (other,) = places(np.frombuffer(key, np.uint64).reshape(1, 2), len(self.table))
        for move in range(MOVES):
            for bucket in (at, other):
                free = np.flatnonzero(self.table[bucket] == 0)
                if len(free):
                    self.table[bucket, free[0]] = mark
                    return True
            slot = move % SLOTS
            mark, self.table[other, slot] = self.table[other, slot], mark
            at, other = other, other ^ _step(mark, len(self.table))
        return False

    def delete(self, key: bytes) -> None:
        (mark,), (at,), (other,) = places(np.frombuffer(key, np.uint64).reshape(1, 2), len(self.table))
        for bucket in (at, other):
            held = np.flatnonzero(self.table[bucket] == mark)
            if len(held):
                self.table[bucket, held[0]] = 0
                return


def _step(mark, buckets):
    return (np.int64(mark) * 0x5BD1E995) & (buckets - 1)


def places(keys: np.ndarray, buckets) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mark, first and second bucket of keys given as rows of two integers."""
    mark = (keys[:, 0] >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
    at = (keys[:, 1] >> np.uint64(8)).astype(np.int64) & (buckets - 1)
    return mark, at, at ^ _step(mark.astype(np.int64), buckets)


class Filters:
    """The filters of all shards laid out one after the other, for probing many keys at once."""

    def __init__(self, tables: dict[int, bytes], shards: int):
        self.buckets = np.array([len(tables.get(i, b"")) // (2 * SLOTS) for i in range(shards)])
        self.start = np.cumsum(self.buckets) - self.buckets
        self.table = np.frombuffer(b"".join(tables[i] for i in sorted(tables)), np.uint16).reshape(-1, SLOTS)

    def may_hold(self, keys: list[bytes]) -> np.ndarray:
        rows = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
        shard = (rows[:, 0].astype(np.uint16).byteswap() % len(self.buckets)).astype(np.int64)
        held = self.buckets[shard] > 0
        mark, at, other = places(rows[held], self.buckets[shard[held]])
        start = self.start[shard[held]]
        held[held] = ((self.table[start + at] == mark[:, None]) | (self.table[start + other] == mark[:, None])).any(axis=1)
        return held


class LineIndex:
    """Shared lines of a changing set of documents, stored as Parquet tables in ``folder``.

    min_chars: characters from which a line counts; min_docs: documents from which it is shared.
    """

    REFERENCES = "key binary, id long, present boolean, batch int"
    SHARED = "key binary, n_docs long, keeper long"
    FILTERS = "shard int, held binary"

    def __init__(self, spark: SparkSession, folder: str | None = None, min_chars: int = 40, min_docs: int = 5, shards: int = 64):
        shared_dir(spark)
        prepare_workers(spark)
        self.spark, self.folder = spark, folder or fresh_dir(spark, "lines")
        self.min_chars, self.min_docs, self.shards, self.batch = min_chars, min_docs, shards, 0
        while folder and self._exists("references", self.batch + 1):
            self.batch += 1

    def _path(self, table: str, batch: int) -> str:
        return f"{self.folder}/{table}/{batch:06d}"

    def _exists(self, table: str, batch: int) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self._path(table, batch)}/_SUCCESS")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    def _read(self, table: str, schema: str, first: int, last: int) -> DataFrame:
        paths = [self._path(table, i) for i in range(max(1, first), last + 1)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(StructType.fromDDL(schema)).parquet(*paths)

    def lines(self, docs: DataFrame, id_col: str, text_col: str, filters=None) -> DataFrame:
        """``id``, ``line``, ``key`` and ``new`` of the long lines; with ``filters``, of those that may be shared."""
        shortest = self.min_chars
        kind = pa.struct([("line", pa.int32()), ("key", pa.binary()), ("new", pa.bool_())])

        def keys(texts: pa.Array) -> pa.Array:
            found = [line_keys(t.as_py() or b"", shortest) for t in texts]
            if filters is not None:
                may = iter(filters.value.may_hold([x[1] for lines in found for x in lines]).tolist())
                found = [[x for x in lines if next(may)] for lines in found]
            every = [x for lines in found for x in lines]
            numbers, digests, new = zip(*every) if every else ((), (), ())
            rows = pa.StructArray.from_arrays([pa.array(numbers, pa.int32()), pa.array(digests, pa.binary()), pa.array(new, pa.bool_())],
                                              fields=list(kind))
            return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), rows)

        of = F.arrow_udf(keys, "array<struct<line: int, key: binary, new: boolean>>")
        return docs.select(F.col(id_col).alias("id"), F.explode(of(F.col(text_col).cast("binary"))).alias("x")).select("id", "x.*")

    def insert(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Add documents that are not in the index."""
        self._change(self.lines(docs, id_col, text_col).where("new").select("key", "id", F.lit(True).alias("present")))

    def delete(self, docs: DataFrame, id_col: str = "doc_id") -> None:
        """Take documents out by id."""
        gone = docs.select(F.col(id_col).alias("id")).distinct()
        self._change(self._live().join(gone, "id", "left_semi").select("key", "id", F.lit(False).alias("present")))

    def _live(self) -> DataFrame:
        """``key`` and ``id`` of the references that hold, and the number ``n`` of documents: rows without an id are one each."""
        every = self._read("references", self.REFERENCES, 1, self.batch).groupBy("key", "id").agg(
            F.max_by("present", "batch").alias("present"), F.count("*").alias("rows"))
        return every.where("present").select("key", "id", F.when(F.col("id").isNull(), F.col("rows")).otherwise(1).alias("n"))

    def _change(self, references: DataFrame) -> None:
        before = self.shared()
        n = self.batch + 1
        references.withColumn("batch", F.lit(n)).write.mode("overwrite").parquet(self._path("references", n))
        old, self.batch = self.batch, n
        counts = self._live().groupBy("key").agg(F.sum("n").alias("n_docs"), F.max("id").alias("keeper"))
        counts.where(F.col("n_docs") >= self.min_docs).write.mode("overwrite").parquet(self._path("shared", n))
        after = self.shared().select("key", F.lit(True).alias("now"))
        keys = before.select("key", F.lit(True).alias("then")).join(after, "key", "full")
        shard = F.conv(F.hex(F.substring("key", 1, 2)), 16, 10).cast("int") % self.shards
        keys = keys.select(shard.alias("shard"), "key", "then", "now")
        filters = self._read("filters", self.FILTERS, old, old)
        keys.groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(_update, self.FILTERS).write.mode(
            "overwrite").parquet(self._path("filters", n))

    def shared(self) -> DataFrame:
        """``key``, ``n_docs`` and ``keeper`` (largest id) of each line in ``min_docs`` documents or more."""
        return self._read("shared", self.SHARED, self.batch, self.batch)

    def clean(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", into: str = "kept") -> DataFrame:
        """``docs`` with a struct ``into``: the ``text`` without shared lines that another document keeps, ``n_lines``, ``n_dropped``."""
        filters = self._read("filters", self.FILTERS, self.batch, self.batch)
        size = filters.agg(F.sum(F.length("held"))).first()[0] or 0
        probe = None
        if size <= BROADCAST_BYTES:
            probe = self.spark.sparkContext.broadcast(Filters({r["shard"]: bytes(r["held"]) for r in filters.collect()}, self.shards))
        lines = self.lines(docs, id_col, text_col, probe).join(self.shared(), "key").where("id <> keeper")
        drops = lines.groupBy("id").agg(F.collect_set("line").alias("drops"))
        rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        kept = F.array_join(F.filter(F.split("text", "\n", -1), lambda x, i: ~F.array_contains("drops", i)), "\n")
        return rows.join(drops, "id", "left").select("row.*", F.struct(
            F.when(F.col("drops").isNull(), F.col("text")).otherwise(kept).alias("text"),
            (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).alias("n_lines"),
            F.coalesce(F.size("drops"), F.lit(0)).alias("n_dropped"),
        ).alias(into))


def _update(keys: pa.Table, filters: pa.Table) -> pa.Table:
    """The filter of one shard after keys came (``now``) or went (``then``)."""
    rows = keys.to_pylist()
    held = Cuckoo(table=filters["held"][0].as_py()) if len(filters) else None
    if held:
        for row in rows:
            if row["then"] and not row["now"]:
                held.delete(row["key"])
    if not held or not all(held.insert(row["key"]) for row in rows if row["now"] and not row["then"]):
        now, size = [row["key"] for row in rows if row["now"]], 0
        while not size or not all(map(held.insert, now)):
            held = Cuckoo(len(now) << size)
            size += 1
    shard = (keys if len(keys) else filters)["shard"][0].as_py()
    return pa.table({"shard": pa.array([shard], pa.int32()), "held": pa.array([held.table.tobytes()], pa.binary())})
