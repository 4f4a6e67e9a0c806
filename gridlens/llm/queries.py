"""The corpus operators applied to the tables of a folder, with production settings.

Each function takes a session and the folder that holds ``documents``,
``embeddings``, ``pages`` and ``benchmark`` as Parquet tables, and returns one
row per row of its table unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import bpe, decontamination, hosts, language, lines, main_text, passages, personal_data, quality_rules, ranked_search, simhash, vectors
from gridlens.llm.labelled_pages import LABELLED_PAGES
from gridlens.session import fresh_dir

#: The byte-level vocabulary file below the folder that TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_50k.json"

#: Verdicts for parts of the web that are settled by hand: host, subdomains included, and start of the path.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Texts with a digit that the personal-data model learns from, by hash of their id, and the longest one drawn.
PERSONAL_DATA_SAMPLE, PERSONAL_DATA_LONGEST = 500, 20_000


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def codec(spark: SparkSession) -> bpe.TextCodec:
    return bpe.TextCodec(spark, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again, and return digests of both."""
    text = codec(spark)
    ids = _table(spark, folder, "documents").select("doc_id", text.encode("text").alias("ids"))
    both = ids.select("doc_id", "ids", text.decode("ids").alias("decoded"))
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def held_out(doc_id: str = "doc_id"):
    """Documents that no model learns from: a fifth, by checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on the labelled documents that are not held out."""
    docs = _table(spark, folder, "documents")
    model = language.train(docs.where(~held_out()))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        "language.score", "language.accepted")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in a ten-word window of a benchmark item, and the items found."""
    found = decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    names = F.array_join(F.sort_array(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of each document over three-word shingles, and its group at two differing bits or fewer."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), width=3, distance=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))


def unshared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines of 40 characters or more that five or more of them share."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    index = lines.LineIndex(spark, min_chars=40, min_docs=5)
    index.insert(docs)
    return index.clean(docs).select(
        "doc_id",
        F.col("kept.n_lines").cast("long").alias("n_lines"),
        F.col("kept.n_dropped").cast("long").alias("n_dropped"),
        F.sha2("kept.text", 256).alias("kept_sha256"),
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings linked at a cosine of 0.98 or more within their label; the smallest id of a group is kept."""
    found = vectors.near_duplicates(_table(spark, folder, "embeddings"), similarity=0.98)
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"), (F.col("vec_id") == F.col("component")).alias("kept"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by rule, else by how the rules judge the pages of its host, domain and suffix."""
    return hosts.judge(_table(spark, folder, "pages"), URL_RULES)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    found = main_text.extract(pages, main_text.train(LABELLED_PAGES))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail addresses, IP addresses, cards and phone numbers in each document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    digits = docs.where(F.col("text").rlike("[0-9]") & (F.length("text") <= PERSONAL_DATA_LONGEST))
    # The hashes come first, so that tasks don't each send a sample's worth of texts to the driver.
    order = F.xxhash64("doc_id")
    drawn = digits.select(order.alias("hash")).orderBy("hash").limit(PERSONAL_DATA_SAMPLE).agg(F.max("hash")).first()[0]
    sample = digits.where(order <= F.lit(drawn)).orderBy(order, "text").limit(PERSONAL_DATA_SAMPLE).collect()
    found = personal_data.personal_data(docs, personal_data.train([row["text"] for row in sample]))
    base = F.filter("personal_data", lambda x: ~x["added"])
    kinds = F.transform(base, lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
              for k, name in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(personal_data.listed(base), 256).alias("base_sha256"),
                        personal_data.listed(F.col("personal_data")).alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The documents with passages of 50 words or more that stand in other documents too."""
    found = passages.repeated_passages(_table(spark, folder, "documents"))
    words = F.aggregate("passages", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select("doc_id", words.alias("n_repeated"), "passages", "others")


def quality_verdicts(spark: SparkSession, folder: str, version: int = 2) -> DataFrame:
    """Quality measurements of each document and whether policy ``version`` keeps it.

    The ledger is stored below the shared folder, with what each rule of the policy costs beside it.
    """
    path, policy = fresh_dir(spark, "quality"), quality_rules.POLICIES[version]
    quality_rules.ledger(_table(spark, folder, "documents")).write.parquet(f"{path}/ledger")
    stored = spark.read.parquet(f"{path}/ledger")
    quality_rules.ablations(stored, policy).write.parquet(f"{path}/ablations")
    return stored.select("doc_id", *(f"measurements.{x}" for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
                         (~quality_rules.passes(quality_rules.POLICIES[1])).alias("base_failed"),
                         quality_rules.passes(policy).alias("kept"), "failures")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=20)
