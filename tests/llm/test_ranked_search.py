"""Ranked search against a plain ranking of all documents, on texts made up for the tests."""

import math
import random
import re
from collections import Counter

from gridlens.llm import ranked_search

WORDS = [f"w{i}" for i in range(60)] + ["Zoë", "ÉCLAIR", "x1"]


def terms(text):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def plain(docs, queries, k):
    counted = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, total = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(w for _, c in counted for w in c)
    found = []
    for item, text in queries:
        scores = []
        for doc, count in counted:
            m = 75 + 25 * sum(count.values()) * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1))) * (10**9 * count[w] // (1000 * count[w] + 12 * m))
                        for w in terms(text) if count[w])
            scores.append((-score, doc is None, doc or 0))
        best = sorted(x for x in scores if x[0])[:k]
        found += [(item, rank + 1, None if x[1] else x[2], -x[0]) for rank, x in enumerate(best)]
    return sorted(found, key=str)


def test_ranks_equal_a_plain_ranking(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_CHARS", 300)
    rng = random.Random(3)
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(WORDS, weights=range(len(WORDS), 0, -1), k=n))
    docs = [(i, text(rng.randint(0, 40))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)] + [(None, docs[7][1]), (7, docs[7][1]), (2000, None), (2001, "..."), (2002, "w1 " * 100_000)]
    queries = [(i, text(12)) for i in range(15)] + [(50, None), (51, ""), (52, "unheard"), (53, docs[7][1]), (54, "w1 w1 W1")]
    table = spark.createDataFrame([(i, t, 0, None) for i, t in docs], "doc_id long, text string, n long, words string").repartition(3)
    asked = spark.createDataFrame(queries + queries[:3], "item_id long, text string")
    found = sorted(map(tuple, ranked_search.search(table, asked, k=20).collect()), key=str)
    assert found == plain(docs, queries, 20)


def test_empty_tables_match_nothing(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "words")], "item_id long, text string")
    for a, b in ((docs.limit(0), items), (docs, items.limit(0)), (docs.where("doc_id > 1"), items.limit(0))):
        assert ranked_search.search(a, b).count() == 0
