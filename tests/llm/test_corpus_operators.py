"""Corpus operators against plain versions of themselves, on small tables made up for the tests."""

import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridlens.llm import bpe, decontamination, hosts, language, lines, main_text, passages, personal_data, simhash, vectors
from gridlens.llm.components import connected_components
from gridlens.llm.labelled_pages import LABELLED_PAGES

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANDOM = random.Random(11)
WORDS = ["".join(RANDOM.choices("abcdefghij", k=5)) for _ in range(400)]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def frame(spark, rows, schema="doc_id long, text string, __id string, id string, key string"):
    """Rows with extra columns whose names the operators might use themselves."""
    width = schema.count(",") + 1
    return spark.createDataFrame([(*row, *[None] * (width - len(row))) for row in rows], schema)


@pytest.fixture(scope="module")
def codec():
    with open(VOCABULARY, encoding="utf-8") as f:
        return bpe.ByteBPE(f.read())


def test_bpe_equals_the_tokenizers_library(codec):
    other = Tokenizer.from_file(VOCABULARY)
    signs = [*"abst' .,\n\t019é", "\u2028", "\u4e2d", "\U0001f600", "\x1c", "<|endoftext|>", "\u0301"]
    for _ in range(2000):
        text = "".join(RANDOM.choices(signs, k=RANDOM.randint(0, 15)))
        ids = other.encode(text, add_special_tokens=False).ids
        assert list(codec.encode(text)) == ids and codec.decode(ids) == text


def test_bpe_columns(spark):
    text = bpe.TextCodec(spark, VOCABULARY)
    docs = frame(spark, [(1, "two words"), (1, "two words"), (2, None), (3, ""), (4, "x" * 200_000)])
    rows = docs.withColumn("ids", text.encode("text")).withColumn("back", text.decode("ids")).collect()
    assert [r.back for r in rows] == [r.text or "" for r in rows]
    assert rows[2].ids == [] and docs.limit(0).withColumn("ids", text.encode("text")).count() == 0


def test_language_of_unseen_texts(spark):
    kinds = {"xx": "shor thing the and of", "yy": "oue eau que les aux", "zz": "ung sch ich der und"}
    rows = [(i, " ".join(random.Random(i).choices(kinds[k].split(), k=20)), k) for i, k in enumerate(list(kinds) * 40)]
    known = spark.createDataFrame(rows[:90], "doc_id long, text string, lang string")
    model = language.train(known)
    asked = frame(spark, [(i, t) for i, t, _ in rows[90:]] + [(900, None), (901, ""), (902, "12 34")])
    found = {r.doc_id: r.language for r in language.identify(asked, model).collect()}
    assert all(found[i].lang == k for i, _, k in rows[90:])
    assert {(found[i].lang, found[i].score, found[i].accepted) for i in (900, 901, 902)} == {("und", 0.0, False)}
    nothing = language.train(known.limit(0))
    assert {r.language.lang for r in language.identify(asked, nothing).collect()} == {"und"}


def components_by_hand(nodes, pairs):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(1, 12)] + [(50, i) for i in range(51, 70)] + [(69, 12), (90, 90), (80, 81), (81, 80)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == components_by_hand({n for p in pairs for n in p}, pairs)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_gray_index_finds_all_near_fingerprints(spark):
    start = RANDOM.getrandbits(64)
    codes = {RANDOM.getrandbits(64) for _ in range(1500)}
    for _ in range(3000):  # a dense group that differs in few places
        codes.add(start ^ sum(1 << b for b in RANDOM.sample(range(0, 60, 4), 3)))
    codes = np.array(sorted(codes), np.uint64)
    rows = spark.createDataFrame([(int(c), i) for i, c in enumerate(codes.view(np.int64))], "code long, id long")
    near = np.argwhere(np.triu(np.bitwise_count(codes[:, None] ^ codes) <= 2, 1))
    forest = simhash.Forest(len(codes))
    forest.link(near[:, 0], near[:, 1])
    found = {r.node: r.component for r in connected_components(simhash.linked_fingerprints(rows.repartition(8), 2)).collect()}
    assert all(found.get(i, i) == forest.root[i] for i in range(len(codes)))


def test_near_duplicates_with_odd_texts(spark):
    rows = [(5, "A b c d"), (3, "a  B c\nd"), (9, None), (8, " \t"), (7, "lone")]
    found = {r.doc_id: (r.fingerprint, r.component) for r in simhash.near_duplicates(frame(spark, rows)).collect()}
    assert found[5] == found[3] and found[5][1] == 3
    assert found[9] == (0, 8) and found[8] == (0, 8) and found[7][1] == 7
    assert simhash.near_duplicates(frame(spark, [])).count() == 0


def test_benchmark_words(spark):
    items = [(1, prose(30, 1)), (2, prose(12, 2)), (3, "Few words"), (4, None), (5, "!!"), (1, prose(30, 1))]
    docs = [(1, f"{prose(40, 9)}, {prose(30, 1).upper()} end"), (2, prose(50, 3)), (3, None), (4, "so few words, few words"),
            (5, prose(9, 2)), (6, " ".join(prose(12, 2).split()[1:]))]
    found = {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"])) for r in decontamination.contamination(
        frame(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found == {1: (71, 30, [1]), 2: (50, 0, []), 3: (0, 0, []), 4: (5, 4, [3]), 5: (9, 0, []), 6: (11, 11, [2])}
    clean = decontamination.contamination(frame(spark, docs), spark.createDataFrame([], "item_id long, text string"))
    assert {r.n_hit for r in clean.collect()} == {0} and clean.count() == 6


def test_line_index_is_reversible(spark):
    shared, other = "x" * 45, "y" * 50
    first = [(i, f"line {i}\n  {shared.upper()} \n{shared}") for i in range(4)] + [(20, None), (21, "")]
    second = [(i, f"{shared}\n{other}") for i in range(30, 36)]
    index = lines.LineIndex(spark, min_chars=40, min_docs=5)
    index.insert(frame(spark, first))
    texts = lambda rows: {r.doc_id: (r.kept.text, r.kept.n_lines, r.kept.n_dropped) for r in index.clean(frame(spark, rows)).collect()}
    before = texts(first)
    assert before[0] == (first[0][1], 3, 0) and before[20] == before[21] == ("", 1, 0)
    index.insert(frame(spark, second))
    both = texts(first + second)
    assert both[0] == ("line 0", 3, 2) and both[30] == ("", 2, 2) and both[35] == (second[-1][1], 2, 0)
    again = lines.LineIndex(spark, index.folder, min_chars=40, min_docs=5)
    again.delete(frame(spark, second))
    index = again
    assert texts(first) == before and index.shared().count() == 0


def test_rows_that_repeat_an_id_count_as_one_document(spark):
    shared, other = "x" * 45, "y" * 50
    rows = [(1, shared)] * 3 + [(2, shared), (3, shared)] + [(None, other)] * 3 + [(4, other), (5, other)]
    index = lines.LineIndex(spark, min_chars=40, min_docs=5)
    index.insert(frame(spark, rows))
    # Each document without an id counts.
    assert [(r.n_docs, r.keeper) for r in index.shared().collect()] == [(5, 5)]
    found = sorted((r.doc_id or 0, r.kept.n_dropped) for r in index.clean(frame(spark, rows)).collect())
    assert found == [(0, 0)] * 3 + [(1, 0)] * 3 + [(2, 0), (3, 0), (4, 1), (5, 0)]


def test_cuckoo_filter_keeps_every_key_until_deleted():
    keys = [random.Random(i).randbytes(16) for i in range(3000)]
    held = lines.Cuckoo(len(keys))
    assert all(map(held.insert, keys))
    probe = lambda: lines.Filters({0: held.table.tobytes()}, 1).may_hold(keys)
    assert probe().all()
    for key in keys[:1500]:
        held.delete(key)
    assert probe()[1500:].all() and probe()[:1500].mean() < 0.01


def test_repeated_passages(spark):
    passage = prose(55, 77)
    docs = [(1, f"{prose(80, 1)} {passage} {prose(60, 2)}"), (2, f"{prose(10, 3)} {passage.upper()}"), (3, prose(300, 4)), (4, None),
            (5, f"{prose(60, 5)} {prose(60, 5)}"), (6, f"{' '.join(passage.split()[:49])} {prose(40, 6)}"), (7, "")]
    found = {r.doc_id: ([tuple(p) for p in r.passages], r.others) for r in passages.repeated_passages(frame(spark, docs)).collect()}
    assert found == {1: ([(80, 135)], [2]), 2: ([(10, 65)], [1])}
    assert passages.repeated_passages(frame(spark, [])).count() == 0


def test_patterns_equal_plain_regular_expressions():
    plain = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"]
    for _ in range(20_000):
        text = "".join(RANDOM.choices("a1@.._+- 9%2é,", k=RANDOM.randint(0, 25)))
        want = sorted((m.start(), k, m.end()) for k, p in enumerate(plain) for m in re.finditer(p, text)
                      if not k or all(int(x) <= 255 for x in m[0].split(".")))
        assert [s for s in personal_data.patterns(text) if s[1] < 2] == want


def test_other_spellings_of_a_number_are_added(spark):
    # Numbers and addresses made up for the test.
    texts = [f"Call +49 30 {n} or mail a{n}@site.example.org from 10.0.0.{n % 200}, order {n}" for n in range(1234560, 1234600)]
    model = personal_data.train(texts)
    text = "é +49 30 1234567, later 0049 30 1234567; total 300"
    found = personal_data.personal_data(frame(spark, [(1, text), (2, None), (3, "")]), model).collect()
    assert [(text[s.start:s.end], s.added) for s in found[0].personal_data] == [("+49 30 1234567", False), ("0049 30 1234567", True)]
    assert found[1].personal_data == found[2].personal_data == []


def test_addresses_with_the_at_sign_spelled_out_are_added():
    # Numbers and addresses made up for the test.
    texts = [f"Call +49 30 {n} or mail a{n}@site.example.org from 10.0.0.{n % 200}, order {n}" for n in range(1234560, 1234600)]
    model = personal_data.train(texts)
    text = "mail john@example.com, later john(at)example.com or John[at]example.com; not jane(at)example.com or (at)home"
    base, added = personal_data.find(text, model)
    assert [text[a:b] for a, _, b in base] == ["john@example.com"]
    assert [(text[a:b], kind) for a, kind, b in added] == [("john(at)example.com", 0), ("John[at]example.com", 0)]
    text = "call +49 30 1234567 (at)00493012345678 or (at)0049301234567"
    assert personal_data.Document(text, personal_data.patterns(text)).skips == [(0, 2)]  # without a mailbox, the number counts


def test_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL", 20)
    monkeypatch.setattr(vectors, "BLOCK", 60)
    make = np.random.default_rng(4)
    centres = make.normal(size=(40, 16))
    points = centres[make.integers(0, 40, 700)] + make.normal(size=(700, 16)) * 0.12
    points[:50] = points[0]
    labels = make.integers(0, 2, 700)
    rows = [(i, p.tolist(), int(k)) for i, (p, k) in enumerate(zip(points, labels))]
    odd = [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [float("nan")] * 16, 1), (1003, rows[0][1], None), (1004, [None] * 16, 1), (1005, [], 1)]
    found = {r.vec_id: (r.n_links, r.component) for r in vectors.near_duplicates(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    root = components_by_hand(range(700), np.argwhere(near).tolist()[:0])
    forest = simhash.Forest(700)
    forest.link(*np.nonzero(near))
    assert near.sum() > 5000 and len(root) == 700
    assert all(found[i] == (near[i].sum(), forest.root[i]) for i in range(700))
    assert all(found[i] == (0, i) for i, _, _ in odd)


def test_host_reputation_shrinks_small_hosts(spark):
    urls = [f"http://bad.example.net/{i}" for i in range(40)] + [f"http://good{i % 9}.example.com/{i}" for i in range(90)]
    urls += ["HTTP://New.example.com", "https://a.Example.org/es/1?x", "nothing", None, "https://example.org/en/12#y", "x://org/"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    rules = {"org/": "allow", "example.org/es/": "block"}
    found = {r.page_id: r for r in hosts.judge(pages, rules, pages.url.contains("bad.")).collect()}
    assert {found[i].verdict for i in range(40)} == {"block"} and {found[i].verdict for i in range(40, 131)} == {"allow"}
    assert tuple(found[131])[1:] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert tuple(found[132])[1:] == tuple(found[133])[1:] == ("", "", None, "allow")
    assert (found[134].rule, found[135].rule) == ("org/", "org/")


def test_main_text():
    model = main_text.train(LABELLED_PAGES)
    page = ("<html><head><title>T</title></head><body><nav><a href='/'>Home</a></nav><script>var t='</p>';</script><article><h1>A &amp; B</h1>"
            "<p>One <b>two</b>\n three.<p>Yes.<div class='comments'><p>I liked this very much. Thank you.</p></div></article><footer>F</footer>")
    assert model.main_text(page) == "A & B One two three. Yes."
    assert model.main_text("") == "" and model.main_text("<p") == "" and model.main_text("<nav><a href='x'>y</a></nav>") == ""


def test_main_text_of_held_out_layouts():
    wrong = total = 0
    for k in range(len(LABELLED_PAGES)):
        model = main_text.train(LABELLED_PAGES[:k] + LABELLED_PAGES[k + 1:])
        page = main_text.Page(LABELLED_PAGES[k])
        full, _ = model.marginals(page.parent, page.features())
        labels = page.labels()
        for block, text, _ in page.texts:
            total += len(text)
            wrong += len(text) * ((full[block] > 0) != labels[block])
    assert wrong < 0.15 * total, (wrong, total)
