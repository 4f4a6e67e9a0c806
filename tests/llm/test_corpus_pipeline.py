"""Stages of the corpus pipeline on made-up documents."""

import corpus_pipeline


def test_one_of_each_group_and_documents_without_an_id_stay(spark):
    text, other = "the bridge over the river opens in spring", "seven grey cats sat on a very old garden wall"
    rows = [(2, text), (1, text), (3, other), (None, text), (None, None), (4, None)]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    found = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert found.columns == list(corpus_pipeline.COLUMNS)
    assert sorted((str(r["doc_id"]), str(r["text"])) for r in found.collect()) == [
        ("1", text), ("3", other), ("4", "None"), ("None", "None"), ("None", text)]


def test_benchmark_passages_count_in_documents_without_an_id(spark, tmp_path):
    item, other = "one two three four five six seven eight nine ten eleven", "seven grey cats sat on a very old garden wall in spring"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, f"so {item}"), (2, other), (None, f"and {item}"), (None, other), (None, None), (3, None)]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    found = corpus_pipeline.without_benchmark(spark, docs, str(tmp_path))
    assert found.columns == list(corpus_pipeline.COLUMNS)
    assert sorted((str(r["doc_id"]), str(r["text"])) for r in found.collect()) == [
        ("2", other), ("3", "None"), ("None", "None"), ("None", other)]


def test_unlabelled_documents_all_stay(spark):
    rows = [(1, "the bridge over the river"), (2, None), (None, ""), (5, "12 34")]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    found = corpus_pipeline.accepted_language(spark, docs, "")
    assert sorted(map(str, found.collect())) == sorted(map(str, docs.collect()))


def test_a_language_is_noted_where_it_is_missing(spark):
    kinds = {"xx": "shor thing the and of", "yy": "oue eau que les aux"}
    rows = [(i, " ".join(kinds[k].split() * 4), k if i < 60 else None) for i, k in enumerate(["xx", "yy"] * 40)] + [(90, "77 88", None)]
    docs = spark.createDataFrame([(i, t, k, None, None) for i, t, k in rows], "doc_id long, text string, lang string, source string, n_chars long")
    found = {r.doc_id: r.lang for r in corpus_pipeline.accepted_language(spark, docs, "").collect()}
    assert found == {i: ["xx", "yy"][i % 2] for i in range(80)}


def test_lines_that_five_documents_share_go(spark):
    shared = "a line of more than forty characters that every page repeats"
    rows = [(i, f"{shared}\nown text {i}") for i in range(1, 6)] + [(6, shared), (7, None), (None, "short")]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    found = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.without_shared_lines(spark, docs, "").collect()}
    assert found == {**{i: (f"own text {i}", 10) for i in range(1, 6)}, 6: (shared, 60), 7: (None, None), None: ("short", 5)}
