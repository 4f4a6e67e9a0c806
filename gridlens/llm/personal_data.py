"""Personal data in texts: fixed patterns, completed by a skip-chain model.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
They miss the same things written another way: a dialling code that begins with 00,
an at sign spelled out, a card number with dots.  A conditional random field
therefore labels everything that looks like a number or an address.  Candidates next
to each other share a potential, and so do distant ones with the same digits or the
same mailbox (skip chains); loopy message passing lets one clear mention settle the
others.  Spans of the patterns always stay; the model only adds to them, also in
texts where the patterns find nothing.

A null text has no spans.  Offsets count code points, and ends are exclusive.  The
time taken grows in step with the length of a text, whatever it holds.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.workers import prepare_workers

KINDS = ("email", "ip", "card", "phone")
_MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_AT = re.compile(r"@|\(at\)|\[at\]")
_ENDS = frozenset("<>()[],;:\"'")
_REST = re.compile(r"[^\s<>()\[\],;:\"']*")
#: Groups of digits with usual separators between them, not inside a word.
_NUMBER = re.compile(r"(?:(?<![+(])[+(]++|(?<![\w+(]))[0-9]++(?:(?: ?[-/(] ?|\)[ ./-]?|[. ])[0-9]++)*(?!\w)")
_QUAD = re.compile(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}")
#: Digits from which a number can be personal.
_LEAST_DIGITS = 7
Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> list[Span]:
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _MAILBOX:
            start -= 1
        match = _DOMAIN.match(text, at + 1) if start < at else None
        if match:
            found.append((start, 0, match.end()))
        free = match.end() if match else at + 1
        at = text.find("@", free)
    return found


def patterns(text: str) -> list[Span]:
    """Spans (start, kind, end) that the patterns find, in order."""
    found = _emails(text)
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = "".join(_DIGIT.findall(m[0]))
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 10 <= len(_DIGIT.findall(m[0])) <= 15:
                    found.append((m.start(), 3, m.end()))
    return sorted(found)


def _candidates(text: str) -> Iterator[Span]:
    """Start, at sign (its end, 0 if none) and end of what the model looks at: words around an at sign, and numbers."""
    free = 0
    for sign in _AT.finditer(text):
        start, after = sign.span()
        if start < free:
            continue
        while start > free and text[start - 1] not in _ENDS and not text[start - 1].isspace():
            start -= 1
        rest = _REST.match(text, after).end()
        end = rest
        while end > after and not (text[end - 1].isascii() and text[end - 1].isalnum()):
            end -= 1
        if end > after:
            yield from ((m.start(), 0, m.end()) for m in _NUMBER.finditer(text, free, start))
            yield start, after, end
            free = end
        else:
            yield from ((m.start(), 0, m.end()) for m in _NUMBER.finditer(text, free, rest))
            free = rest
    yield from ((m.start(), 0, m.end()) for m in _NUMBER.finditer(text, free))


def _shape(token: str, digits: str, address: bool) -> list[int]:
    """Features of a candidate: address, length of its number, how it begins, groups, check digit."""
    if address:
        return [0, 1]
    n = len(digits)
    row = [0, 2 + (0 if n < _LEAST_DIGITS else 1 if n < 10 else 2 if n < 14 else 3 if n < 20 else 4)]
    if _QUAD.fullmatch(token):
        row.append(7)
    if token.lstrip("(").startswith("+"):
        row.append(8)
    elif digits.startswith("00") and digits[2:3] != "0":
        row.append(9)
    row.append(10 if token.isdigit() else 11)
    if 14 <= n <= 19:
        row.append(12 if luhn(digits) else 13)
    return row


SHAPES, STATES = 14, len(KINDS) + 1


class Document:
    """Candidates of a text, what the patterns say of them, and the pairs that share a potential."""

    def __init__(self, text: str, base: list[Span]):
        self.spans, self.rows, self.known = [], [], []
        #: Candidates that can be personal data: whole addresses, and numbers that are long enough.
        self.open = []
        same, next_base = defaultdict(list), 0
        for start, at, end in _candidates(text):
            token = text[start:end]
            digits = "".join(_DIGIT.findall(token))
            if not at and len(digits) < 2:
                continue
            while next_base < len(base) and base[next_base][2] <= start:
                next_base += 1
            over = next_base < len(base) and base[next_base][0] < end
            mailbox = _AT.split(token, maxsplit=1)[0] if at else ""
            address = bool(mailbox) and "." in text[at:end]
            i = len(self.spans)
            self.spans.append((start, end))
            self.rows.append(_shape(token, digits, address))
            self.known.append(base[next_base][1] + 1 if over else 0)
            if not over and (address or not at and len(digits) >= _LEAST_DIGITS):
                self.open.append(i)
            # Numbers are the same if their last nine digits are: codes in front are often left out.
            if mailbox:
                same[mailbox.lower()].append(i)
            elif len(digits) >= 9:
                same[digits[-9:]].append(i)
        self.chain = [(i, i + 1) for i in range(len(self.spans) - 1)]
        # A chain through equal candidates carries a label as far as links between all of them would.
        self.skips = [pair for places in same.values() for pair in zip(places, places[1:])]


class SkipChain:
    """Potentials: features by state, neighbours, and equal candidates."""

    def __init__(self, shapes: np.ndarray, chain: np.ndarray, skip: np.ndarray, evidence: float):
        self.shapes, self.chain, self.skip, self.evidence = shapes, chain, skip, evidence

    def marginals(self, doc: Document, known: list[int], rounds: int = 10) -> np.ndarray:
        """State probabilities of each candidate; ``known`` holds pattern labels, 0 if none."""
        return self.beliefs(doc, known, rounds)[0]

    def beliefs(self, doc: Document, known: list[int], rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
        """State probabilities of each candidate and of each pair of equal ones, by loopy message passing."""
        own = np.array([self.shapes[row].sum(axis=0) for row in doc.rows])
        seen = np.flatnonzero(known)
        own[seen, np.array(known)[seen]] += self.evidence
        pairs = np.array(doc.chain + doc.skips, int).reshape(-1, 2)
        if not len(pairs):
            return _normal(own), np.empty((0, STATES, STATES))
        ties = np.concatenate((np.repeat(self.chain[None], len(doc.chain), 0), np.repeat(self.skip[None], len(doc.skips), 0)))
        source, target = np.concatenate((pairs, pairs[:, ::-1])).T
        both, back = np.concatenate((ties, ties.transpose(0, 2, 1))), np.roll(np.arange(2 * len(pairs)), len(pairs))
        sent = np.zeros((len(source), STATES))
        for _ in range(rounds):
            belief = own.copy()
            np.add.at(belief, target, sent)
            out = np.log(np.exp((belief[source] - sent[back])[:, :, None] + both).sum(axis=1))
            out -= out.max(axis=1, keepdims=True)
            if np.abs(out - sent).max() < 1e-4:
                break
            sent = out / 2 + sent / 2
        belief = own.copy()
        np.add.at(belief, target, sent)
        # What each side of a pair believes without the other.
        left, right = (belief[source] - sent[back])[len(doc.chain):len(pairs)], (belief[source] - sent[back])[len(pairs) + len(doc.chain):]
        equal = left[:, :, None] + right[:, None, :] + self.skip
        return _normal(belief), _normal(equal.reshape(len(equal), STATES ** 2)).reshape(equal.shape)


def _normal(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _respelled(text: str, base: list[Span]) -> tuple[str, list[Span]]:
    """``text`` and below it, on lines of their own, its personal data in spellings that the patterns miss.

    A phone number comes as digits alone, and another one with 00 in front.  Numbers that are no personal data follow,
    each of them twice: as long as a phone number but without any sign of one, or a card with a wrong check digit.
    """
    base = list(base)
    for start, kind, end in base[:]:
        found = text[start:end]
        digits = "".join(_DIGIT.findall(found))
        lines = []
        if kind == 0:
            lines = [(found.replace("@", "(at)"), True)]
        elif kind == 2:
            lines = [(".".join(digits[i:i + 4] for i in range(0, len(digits), 4)), True)]
            lines += 2 * [(digits[:-1] + digits[-1].translate(_OTHER_DIGITS[0]), False)]
        elif kind == 3:
            lines = [(digits, True), ("00" + found[1:].translate(_OTHER_DIGITS[0]), True),
                     *2 * [(digits.translate(_OTHER_DIGITS[1]), False), (found[1:].translate(_OTHER_DIGITS[2]), False)]]
        for line, personal in lines:
            if personal:
                base.append((len(text) + 1, kind, len(text) + 1 + len(line)))
            text += "\n" + line
    return text, base


_OTHER_DIGITS = [str.maketrans("0123456789", to) for to in ("3456789123", "7891234567", "5678912345")]


def train(texts: list[str], rounds: int = 40, rate: float = 0.5, hidden: float = 0.3, seed: int = 5) -> SkipChain:
    """Learn from what the patterns find, and from the same things in spellings that they miss.

    The model sees a part of the patterns' labels only, and none of the other spellings, so that shape and company count.
    Features and the potentials of equal things are learned by gradient steps; neighbours by counting their labels.
    """
    lessons, random = [], np.random.default_rng(seed)
    chain, skip = (np.full((STATES, STATES), 0.5) for _ in range(2))
    for text in texts:
        doc = Document(*_respelled(text, patterns(text)))
        if doc.spans:
            known = np.array(doc.known)
            first = sum(start < len(text) for start, _ in doc.spans)
            lessons.append((doc, known, first))
            for counts, pairs in ((chain, doc.chain[:max(0, first - 1)]), (skip, doc.skips)):
                for i, j in pairs:
                    counts[known[i], known[j]] += 1
                    counts[known[j], known[i]] += 1
    ties = [np.log(x * x.sum() / np.outer(x.sum(axis=1), x.sum(axis=1))) for x in (chain, skip)]
    # A neighbour says little.
    model = SkipChain(np.zeros((SHAPES, STATES)), 0.2 * ties[0], ties[1], evidence=6.0)
    n, n_pairs = sum(len(known) for _, known, _ in lessons) or 1, skip.sum() / 2
    for _ in range(rounds):
        step, tie = np.zeros_like(model.shapes), np.zeros_like(skip)
        for doc, known, first in lessons:
            shown = np.where(random.random(len(known)) < hidden, 0, known)
            shown[first:] = 0
            single, equal = model.beliefs(doc, shown.tolist())
            for row, error in zip(doc.rows, np.eye(STATES)[known] - single):
                step[row] += error
            for (i, j), found in zip(doc.skips, equal):
                tie[known[i], known[j]] += 1
                tie -= found
        model.shapes += rate * (20 * step / n - 0.002 * model.shapes)
        model.skip = model.skip + rate * (10 * (tie + tie.T) / n_pairs - 0.002 * model.skip)
    return model


def find(text: str, model: SkipChain, sure: float = 0.95) -> tuple[list[Span], list[Span]]:
    """Spans of the patterns, and those that the model adds where no pattern's span lies."""
    base = patterns(text)
    doc, added = Document(text, base), []
    if doc.open:
        chances = model.marginals(doc, doc.known)
        for i in doc.open:
            kind = int(chances[i].argmax())
            if kind and chances[i, kind] >= sure:
                added.append((doc.spans[i][0], kind - 1, doc.spans[i][1]))
    return base, added


def personal_data(docs: DataFrame, model: SkipChain, text_col: str = "text", into: str = "personal_data") -> DataFrame:
    """``docs`` with an array ``into`` of ``start``, ``kind`` (number in ``KINDS``), ``end`` and whether the model ``added`` it."""
    prepare_workers(docs.sparkSession)
    kind = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("added", pa.bool_())])

    def spans(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            base, added = find(text.as_py() or "", model)
            rows.append([dict(zip(("start", "kind", "end", "added"), x)) for x in sorted([(*x, False) for x in base] + [(*x, True) for x in added])])
        return pa.array(rows, pa.list_(kind))

    return docs.withColumn(into, F.arrow_udf(spans, "array<struct<start: int, kind: int, end: int, added: boolean>>")(text_col))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")
