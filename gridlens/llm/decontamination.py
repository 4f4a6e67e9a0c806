"""Finding benchmark passages in a corpus by word windows.

Every window of ``window`` consecutive words of a benchmark item is a key of a
broadcast hash table.  Documents are scanned window by window; hits are verified
word by word.  All of it is built-in column functions.  The benchmark is sent in
blocks of bounded size, so a larger one takes more passes, not more memory.

An item with fewer words than a window is one window; an item or a text without
words, or null, has none.  Repeated items and windows count once for each item
id; repeated document ids are taken together.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters between words: ASCII without digits and small letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Benchmark windows broadcast at once, about 100 bytes each.
BLOCK_WINDOWS = 500_000


def words(text: Column) -> Column:
    """Words of a text with ASCII capitals folded; other scripts are kept as they are."""
    # lower() is the faster way, and right where no other capitals can occur.
    folded = F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(F.coalesce(folded.otherwise(F.lower(text)), F.lit("")), SEPARATORS), "")


def _key(hashes: Column, at: Column, width: int) -> Column:
    return F.xxhash64(*(F.get(hashes, at + k) for k in range(width)))


def benchmark_windows(benchmark: DataFrame, window: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct windows of the items: ``item``, ``width`` in words and the ``gram`` itself."""
    items = benchmark.select(F.col(id_col).alias("item"), words(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    items = items.withColumn("width", F.least(F.size("words"), F.lit(window)))
    grams = F.transform(F.sequence(F.lit(1), F.size("words") - F.col("width") + 1), lambda i: F.slice("words", i, F.col("width")))
    return items.select("item", "width", F.explode(grams).alias("gram")).distinct()


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document: ``n_words``, the ``spans`` (start and end word) of hits, ``n_hit`` words in them, and ``items``."""
    grams = benchmark_windows(benchmark, window, item_id_col, item_text_col)
    sizes = {row["width"]: row["count"] for row in grams.groupBy("width").count().collect()}
    blocks = -(-sum(sizes.values()) // BLOCK_WINDOWS)
    texts = docs.select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("words"))
    texts = texts.select("id", "words", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    parts = []
    for width in sorted(sizes) or [window]:
        own = grams.where(F.col("width") == width)
        own = own.withColumn("key", F.xxhash64(*(F.xxhash64(F.get("gram", F.lit(k))) for k in range(width))))
        starts = F.sequence(F.lit(0), F.size("words") - width)
        keys = F.when(F.size("words") >= width, F.transform(starts, lambda i: _key(F.col("hashes"), i, width)))
        for block in range(max(1, blocks)):
            part = own.where(F.pmod("key", F.lit(max(1, blocks))) == block).select("key", "gram", "item")
            # One more key, which every document has at its end, brings its number of words along.
            ends = part.sparkSession.range(1).select(F.lit(0).cast("long").alias("key"), F.lit(None).cast("array<string>").alias("gram"),
                                                     F.lit(None).cast(dict(part.dtypes)["item"]).alias("item"))
            scanned = texts.select("id", "words", F.posexplode(F.concat(F.coalesce(keys, F.array().cast("array<long>")), F.array(F.lit(0).cast("long")))))
            hits = scanned.join(F.broadcast(part.union(ends)), F.col("col") == F.col("key")).where(
                F.when(F.col("gram").isNull(), F.col("pos") == F.greatest(F.size("words") - width + 1, F.lit(0)))
                .otherwise(F.slice("words", F.col("pos") + 1, F.lit(width)) == F.col("gram")))
            parts.append(hits.select("id", F.size("words").alias("n_words"), "item",
                                     F.when(F.col("gram").isNotNull(), F.struct(F.col("pos").alias("start"), (F.col("pos") + width).alias("end"))).alias("span")))
    found = reduce(DataFrame.union, parts).groupBy("id").agg(
        F.max("n_words").alias("n_words"), F.sort_array(F.collect_set("span")).alias("hits"), F.collect_set("item").alias("items"))
    covered = F.aggregate("hits", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda done, x: F.struct(
        F.greatest(done["end"], x["end"]).alias("end"),
        (done["n"] + x["end"] - F.least(F.greatest(done["end"], x["start"]), x["end"])).alias("n")))["n"]
    return found.select(F.col("id").alias(id_col), "n_words", F.col("hits").alias("spans"), covered.alias("n_hit"), "items")
