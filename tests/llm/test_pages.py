"""Verdicts on pages from the outcomes of their hosts, and main text of broken pages."""

import time

from gridlens.llm import hosts, main_text
from gridlens.llm.labelled_pages import LABELLED_PAGES


def test_pages_settled_by_a_rule_decide_on_the_rest_of_their_host(spark):
    # Hosts made up for the test; their names say nothing.
    urls = [f"http://one.example.net/x/{i}" for i in range(60)] + [f"http://two.sample.net/y/{i}" for i in range(60)]
    urls += ["http://one.example.net/other", "http://two.sample.net/other", "http://new.sample.net/", "http://far.org/", None]
    pages = spark.createDataFrame([(i, u, None, None) for i, u in enumerate(urls)], "page_id long, url string, host string, rule string")

    def verdicts(rules):
        return [r.verdict for r in hosts.judge(pages, rules).orderBy("page_id").collect()]

    found = verdicts({"net/x/": "block", "net/y/": "allow"})
    assert found == ["block"] * 60 + ["allow"] * 60 + ["block", "allow", "allow", "allow", "allow"]
    turned = verdicts({"net/x/": "allow", "net/y/": "block"})
    assert turned[:122] == ["allow"] * 60 + ["block"] * 60 + ["allow", "block"] and turned[123:] == ["allow", "allow"]
    assert set(verdicts({})) == {"allow"}
    assert hosts.judge(pages.limit(0), {"net/x/": "block"}).count() == 0


def test_broken_markup_takes_linear_time():
    model = main_text.TreeModel([0.0] * len(main_text.FEATURES), (0.0, 0.0))
    started = time.process_time()
    for page in ("<head>" * 50_000, "<div>" * 50_000 + "</p>" * 50_000, "<p><button>" + "<ul>" * 50_000, "<script" * 50_000, "<x>" * 50_000,
                 '<a "' * 50_000, "<!--" * 50_000):
        model.main_text(page)
    assert time.process_time() - started < 20


def test_elements_closed_by_others():
    page = main_text.Page("<head><title>T</title></head><ul><li>a<li>b<ul><li>c</ul></ul><p>d<div>e</p>f</div><p>g<button><p>h</button>i")
    names = [(page.tags[block], text, page.tags[page.parent[block]] if page.parent[block] >= 0 else "") for block, text, _ in page.texts]
    assert names == [("li", "a", "ul"), ("li", "b", "ul"), ("li", "c", "ul"), ("p", "d", ""), ("div", "e", ""), ("div", "f", ""),
                     ("p", "g", ""), ("p", "h", "button"), ("p", "i", "")]


def test_text_behind_a_head_that_never_ends_is_kept():
    model = main_text.train(LABELLED_PAGES)
    assert model.main_text("<head><article><p>One sentence. And another one.</p></article>") == "One sentence. And another one."
