"""Quality rules whose outcomes are kept in a ledger, so that policies can change without reading texts again.

``ledger`` measures every text once and evaluates every rule once.  It returns the
measurements and a mask with one bit for each failed rule, to be stored.  A policy is
a set of rules under a version; applying one, or asking what each of its rules costs,
only combines bits.  All of it is built-in column functions.

Words are runs without ASCII white space.  A null text has no words and fails like
an empty one.  Repeated rows and rows without an id are judged one by one.  Texts are
measured whole, which takes about 50 bytes of memory for each word of one text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    name: str
    fails: str  # a condition on the measurements


#: A rule's place is its bit in stored ledgers: add new ones at the end and never reuse a place.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("capitals", "2 * n_capitals > word_chars"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
)

#: The rules of each policy version.  Published versions stay as they are.
POLICIES = {
    1: ("few_words", "repeated_phrases"),
    2: ("few_words", "repeated_phrases", "symbols", "capitals", "repeated_lines", "word_length"),
}


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per row of ``docs``: its id, its ``measurements`` and the ``failures``, a bit for each rule."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.select("id", lines.alias("lines"), F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "").alias("words"),
                       F.regexp_replace("text", "[^A-Z#*$%&|<>]+", "").alias("signs"))
    rows = rows.select("id", "lines", F.length(F.array_join("words", "")).alias("word_chars"), F.length("signs").alias("n_signs"),
                       F.length(F.regexp_replace("signs", "[^A-Z]+", "")).alias("n_capitals"),
                       F.transform("words", lambda x: F.xxhash64(x)).alias("words"))
    window = F.transform("words", lambda x, i: F.xxhash64(x, F.get("words", i + 1), F.get("words", i + 2)))
    rows = rows.withColumn("windows", F.slice(window, 1, F.greatest(F.size("words") - 2, F.lit(0))))
    # Most texts repeat no window.  In the others, equal windows lie side by side once they are sorted.
    placed = F.sort_array(F.transform("windows", lambda x, i: F.struct(x.alias("window"), i.alias("at"))))
    rows = rows.withColumn("placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed))
    same = lambda x, i: F.coalesce(x["window"] == F.get("placed", i)["window"], F.lit(False))
    again = F.transform(F.filter("placed", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"])
    # A repeated window adds its three words without those that the one before it has added.
    covered = F.aggregate(F.sort_array(again), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda done, at: F.struct(
        (at + 3).alias("end"), (done["n"] + at + 3 - F.greatest(done["end"], at)).alias("n")))["n"]
    found = rows.select(
        "id",
        F.size("words").cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"),
        (F.col("n_signs") - F.col("n_capitals")).cast("long").alias("n_symbols"),
        F.col("n_capitals").cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))
    bits = " | ".join(f"if({rule.fails}, {1 << place}L, 0L)" for place, rule in enumerate(rules))
    return found.select(F.col("id").alias(id_col), F.struct(*found.columns[1:]).alias("measurements"), F.expr(bits).alias("failures"))


def mask(names: tuple[str, ...], rules: tuple[Rule, ...] = RULES) -> int:
    """The bits of the named rules."""
    places = {rule.name: place for place, rule in enumerate(rules)}
    return sum(1 << places[name] for name in names)


def passes(names: tuple[str, ...], rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a row of a ledger passes all of the named rules."""
    return F.col("failures").bitwiseAND(F.lit(mask(names, rules)).cast("long")) == 0


def ablations(stored: DataFrame, names: tuple[str, ...], rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """For each rule of a policy: rows that fail it, and rows that would be kept without it.

    Rows are counted by their bits first, so that each rule only looks at the few patterns.
    """
    own = F.col("failures").bitwiseAND(F.lit(mask(names, rules)).cast("long"))
    patterns = stored.groupBy(own.alias("bits")).agg(F.count("*").alias("rows"))
    each = F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(mask((name,), rules)).cast("long").alias("bit")) for name in names))
    counted = patterns.select("bits", "rows", F.inline(each))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0))
    return counted.groupBy("rule").agg(total(F.expr("(bits & bit) <> 0")).alias("n_failed"),
                                       total(F.expr("bits = bit")).alias("n_only"))
