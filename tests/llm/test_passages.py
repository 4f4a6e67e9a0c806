"""Repeated passages against a plain comparison of all windows of ``SHORTEST`` words."""

import random
from collections import defaultdict

import pytest

from gridlens.llm import passages


def by_hand(texts):
    """Stretches of words that another text has as well, and all texts that share a part of them."""
    holders = defaultdict(set)
    windows = [(i, at, tuple(words[at:at + passages.SHORTEST])) for i, text in texts.items() for words in [text.split()]
               for at in range(len(words) - passages.SHORTEST + 1)]
    for i, _, window in windows:
        holders[window].add(i)
    stretches, others = defaultdict(list), defaultdict(set)
    for i, at, window in windows:
        if len(holders[window]) > 1:
            others[i] |= holders[window] - {i}
            if stretches[i] and at <= stretches[i][-1][1]:
                stretches[i][-1] = (stretches[i][-1][0], at + passages.SHORTEST)
            else:
                stretches[i].append((at, at + passages.SHORTEST))
    return dict(stretches), others


@pytest.fixture
def many_partitions(spark):
    settings = {"spark.sql.shuffle.partitions": "24", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("size", [45, 50])
def test_passages_around_a_line_of_many_documents(spark, many_partitions, size):
    draw = random.Random(size)
    words = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(500)]
    line, some = draw.choices(words, k=size), lambda n: draw.choices(words, k=n)
    texts = {i: some(30) + draw.choices(words[:3], k=3) + line + draw.choices(words[:3], k=3) + some(30) for i in range(600)}
    # The same fifteen words before the line, and other words behind it.
    before = some(15)
    texts |= {700: some(20) + before + line + ["a"] + some(30), 701: some(40) + before + line + ["z"] + some(30)}
    texts = {i: " ".join(text) for i, text in texts.items()}
    stretches, others = by_hand(texts)
    found = {r.doc_id: r for r in passages.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert {i: [tuple(p) for p in r.passages] for i, r in found.items()} == stretches
    assert stretches[700] == [(20, 35 + size)] and all(r.others and set(r.others) <= others[i] for i, r in found.items())


def test_a_template_with_one_word_of_its_own_is_no_passage(spark):
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(4000)]
    before, after = draw.choices(words, k=30), draw.choices(words, k=30)
    texts = [(i, " ".join([*before, word, *after])) for i, word in enumerate(dict.fromkeys(words))]
    assert passages.repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).count() == 0
