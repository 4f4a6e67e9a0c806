"""The quality ledger against a plain count of the same figures, on texts made up for the tests."""

import random
import re

from gridlens.llm import quality_rules

SIGNS = ["a", "b", "AB", "é#", "x|", " ", "  ", "\n", "\t", "\x1c", " "]


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(re.findall("[A-Z]", text or "")),
            len(lines), len(lines) - len(set(lines)), len(repeated))


def test_measurements_equal_a_plain_count(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices(SIGNS, k=rng.randint(0, 60))) for _ in range(300)] + [None, "", "one", "a b", "a a a a", "x " * 50_000]
    docs = spark.createDataFrame([(i // 2, t, None, None) for i, t in enumerate(texts)], "doc_id long, text string, id string, words string")
    found = quality_rules.ledger(docs.coalesce(1)).collect()
    assert [tuple(r.measurements) for r in found] == [plain(t) if len(t or "") < 1000 else (50_000, 50_000, 0, 0, 1, 0, 50_000) for t in texts]
    assert [r.doc_id for r in found] == [i // 2 for i in range(len(texts))]
    assert quality_rules.ledger(docs.limit(0)).count() == 0


def test_policies_and_ablations_combine_bits(spark):
    good = " ".join(f"word{i}" for i in range(60))
    texts = {1: good, 2: "short", 3: good.upper(), 4: "again and again " * 40, 5: good.replace(" ", " | "), 6: "A B C " * 9}
    stored = quality_rules.ledger(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).cache()
    kept = lambda version: {r.doc_id for r in stored.where(quality_rules.passes(quality_rules.POLICIES[version])).collect()}
    assert (kept(1), kept(2)) == ({1, 3, 5}, {1})
    costs = {r.rule: (r.n_failed, r.n_only) for r in quality_rules.ablations(stored, quality_rules.POLICIES[2]).collect()}
    assert costs == {"few_words": (2, 1), "repeated_phrases": (2, 1), "symbols": (1, 1), "capitals": (2, 1), "repeated_lines": (0, 0), "word_length": (1, 0)}
    assert quality_rules.ablations(stored.limit(0), quality_rules.POLICIES[2]).count() == 0
