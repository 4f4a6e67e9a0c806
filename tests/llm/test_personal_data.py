"""What the patterns for personal data find, and what the model adds to them.

All numbers and addresses are made up for the tests.
"""

import random
import re
import time

import pytest

from gridlens.llm import personal_data


@pytest.fixture(scope="module")
def model():
    texts = [f"Call +49 30 {n} or mail a{n}@site.example.org from 10.0.0.{n % 200}, order {n}" for n in range(1234560, 1234600)]
    return personal_data.train(texts)


def found(text, model):
    base, added = personal_data.find(text, model)
    return [text[a:b] for a, _, b in base], [(text[a:b], personal_data.KINDS[kind]) for a, kind, b in added]


def test_cards_and_phones_equal_plain_regular_expressions():
    draw = random.Random(3)

    def passes(digits):
        return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0

    seen = set()
    for _ in range(20_000):
        text = "".join(draw.choices("0123456789+ -().x", [6] * 10 + [2, 3, 2, 1, 1, 1, 1], k=draw.randint(8, 45)))
        cards = [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([ -]?[0-9])+", text)
                 if 14 <= len(d := re.sub("[^0-9]", "", m[0])) <= 19 and passes(d)]
        phones = [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text)
                  if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        assert [s for s in personal_data.patterns(text) if s[1] > 1] == sorted(cards + phones)
        seen |= {s[1] for s in cards + phones}
    assert seen == {2, 3}


def test_the_model_finds_numbers_where_the_patterns_find_nothing(model):
    assert found("ring 0049 30 7654321 after six", model) == ([], [("0049 30 7654321", "phone")])


def test_a_clear_mention_settles_the_same_digits_elsewhere(model):
    assert found("+49 30 1234567, " + "some words " * 50 + "0301234567", model) == (["+49 30 1234567"], [("0301234567", "phone")])


def test_plain_numbers_stay_untouched(model):
    for text in ("order 7654321, invoice 4930765432, again invoice 4930765432", "id 1700000000 of 2024-05-06 12.30", "0000000000",
                 "card 9807915762804490 with a wrong digit", "token 908038b7daaf9112345678e7", "@home, joe@localhost, (at)home", "", "12"):
        assert found(text, model) == ([], []), text


def test_long_texts_without_a_space_take_linear_time(model):
    started = time.process_time()
    for text in ("a@b.org " + "x" * 1_000_000, "(" * 1_000_000, "@" * 500_000, "1" * 1_000_000 + "x", "1(((" * 100_000, "(at)" * 100_000):
        personal_data.find(text, model)
    assert time.process_time() - started < 30
