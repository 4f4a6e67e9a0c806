"""From raw documents to clean, tokenized training text.

Each stage takes (spark, docs, folder) and returns the documents that it keeps,
with the columns of the ``documents`` table; the last one returns their tokens.
``run`` writes every stage as Parquet below ``spark.checkpoint.dir`` and reads it
back, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import decontamination, language, lines, queries, simhash
from gridlens.session import fresh_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def accepted_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents whose language is recognised, and note it where ``lang`` is missing.

    Languages are learned from the labelled documents.  If none is labelled, none can be recognised, and all stay.
    """
    model = language.train(docs.where(~queries.held_out()))
    if set(model.languages) <= {language.UNDETERMINED}:
        return docs.select(*COLUMNS)
    found = language.identify(docs, model)
    found = found.where("language.accepted").withColumn("lang", F.coalesce("lang", "language.lang"))
    return found.select(*COLUMNS)


def without_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that five or more documents share, and documents of which nothing is left."""
    index = lines.LineIndex(spark, min_chars=40, min_docs=5)
    index.insert(docs)
    found = index.clean(docs).where("kept.n_dropped = 0 or trim(kept.text) <> ''")
    return _with_text(found, F.col("kept.text"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and documents without an id."""
    groups = simhash.near_duplicates(docs, width=3, distance=2).where("doc_id = component")
    first = docs.join(groups.select("doc_id"), "doc_id", "left_semi").select(*COLUMNS)
    return first.union(docs.where("doc_id is null").select(*COLUMNS))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a ten-word passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    # Documents without an id go by their text, which alone decides.
    docs = docs.withColumn("key", F.coalesce(F.col("doc_id").cast("string"), F.sha2("text", 256)))
    leaks = decontamination.contamination(docs, benchmark, id_col="key").where("n_hit > 0").select("key")
    return docs.join(leaks, "key", "left_anti").select(*COLUMNS)


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each text, and whether they decode to the same text."""
    codec = queries.codec(spark)
    ids = docs.select("doc_id", "lang", "source", "text", codec.encode("text").alias("ids"))
    same = codec.decode("ids") == F.coalesce("text", F.lit(""))
    return ids.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), same.alias("round_trip"))


def _with_text(docs: DataFrame, text) -> DataFrame:
    docs = docs.withColumn("text", F.when(F.col("text").isNotNull(), text))
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


STAGES = [
    ("language_id", accepted_language),
    ("line_dedup", without_shared_lines),
    ("simhash_near_dedup", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark),
    ("bpe_tokens", tokenized),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder`` and return the tokens."""
    docs, work = spark.read.parquet(f"{folder}/documents.parquet"), fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
