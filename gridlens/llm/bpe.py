"""Byte-level byte-pair encoding and decoding of text columns.

A word's symbols form a doubly linked list; a priority queue holds the possible
merges by rank, and entries whose symbols have changed since are skipped when
they surface.  That is O(n log n) in the word's length, so a text without any
break costs no more per byte than prose.  Decoding concatenates the
vocabulary's byte strings.

Nulls encode as the empty text, and decoding skips them.  Ids, texts and all other columns are kept as
they are; repeated rows give repeated results.
"""

from __future__ import annotations

import heapq
import json
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.workers import prepare_workers

#: How byte-level vocabularies split text before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words remembered per Python worker, and the longest one worth remembering.
MEMO_WORDS, MEMO_CHARS = 1_000_000, 48


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = (b for b in range(256) if b not in set(shown))
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Memo(dict):
    """Token ids by word as the bytes of 32-bit integers, filled on demand and emptied when full."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = array("i", self.encode(word.encode())).tobytes()
        if len(word) <= MEMO_CHARS:
            if len(self) >= MEMO_WORDS:
                self.clear()
            self[word] = ids
        return ids


class ByteBPE:
    """A byte-level BPE vocabulary read from the JSON text of a ``tokenizers`` file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        symbols, vocab = byte_symbols(), spec["model"]["vocab"]
        self.strings = {i: bytes(symbols[c] for c in token) for token, i in vocab.items()
                        if all(c in symbols for c in token)}
        self.bytes = [vocab[c] for c, _ in sorted(symbols.items(), key=lambda x: x[1])]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        #: By rank: left symbol, right symbol and what they become; and the rank by pair.
        self.merged = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        self.ranks = {left << 32 | right: rank for rank, (left, right, _) in enumerate(self.merged)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings |= {i: s.encode() for s, i in self.special.items()}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("memo", "words", "marks")}

    def _prepare(self) -> None:
        self.memo, self.words = _Memo(self.merge), regex.compile(WORDS)
        marks = sorted(self.special, key=len, reverse=True)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, marks)) + ")") if marks else None

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word."""
        ids, n, rank_of, merged = [self.bytes[b] for b in word], len(word), self.ranks.get, self.merged
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # An entry is the rank, then the position of the left symbol, in one integer.
        queue = [rank << 32 | i for i in range(n - 1) if (rank := rank_of(ids[i] << 32 | ids[i + 1])) is not None]
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            i = entry & 0xFFFFFFFF
            left, right, new = merged[entry >> 32]
            j = after[i]
            if ids[i] != left or j >= n or ids[j] != right:
                continue  # stale: a better merge took one of the two symbols
            ids[i], ids[j] = new, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (rank := rank_of(new << 32 | ids[k])) is not None:
                    heapq.heappush(queue, rank << 32 | i)
            k = before[i]
            if k >= 0 and (rank := rank_of(ids[k] << 32 | new)) is not None:
                heapq.heappush(queue, rank << 32 | k)
        return [x for x in ids if x >= 0]

    def encode(self, text: str) -> array:
        """Token ids of a text; the strings of special tokens in it become their ids."""
        if "memo" not in self.__dict__:
            self._prepare()
        ids = array("i")
        known, split = self.memo.__getitem__, self.words.findall
        for k, part in enumerate(self.marks.split(text) if self.marks else [text]):
            if k % 2:
                ids.append(self.special[part])
            else:
                ids.frombytes(b"".join(map(known, split(part))))
        return ids

    def decode(self, ids) -> str:
        return b"".join(map(self.strings.__getitem__, ids)).decode(errors="replace")


class TextCodec:
    """Encodes and decodes columns with one vocabulary, which is sent to each executor once."""

    def __init__(self, spark: SparkSession, path: str):
        """``path``: the vocabulary's JSON file, where the Spark driver runs."""
        prepare_workers(spark)
        with open(path, encoding="utf-8") as f:
            shared = spark.sparkContext.broadcast(ByteBPE(f.read()))

        def encode(texts: pa.Array) -> pa.Array:
            bpe, ids, ends = shared.value, array("i"), [0]
            for text in texts:
                ids.extend(bpe.encode(text.as_py() or ""))
                ends.append(len(ids))
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))

        def decode(rows: pa.Array) -> pa.Array:
            bpe = shared.value
            # By way of numpy, as Arrow makes an object of its own for each number that it hands over.
            lists = (ids.values.drop_null().to_numpy().tolist() if ids.is_valid else () for ids in rows)
            return pa.array(map(bpe.decode, lists), pa.string())

        # Declared so that Spark doesn't encode again for every use of the ids.
        self._encode = F.arrow_udf(encode, "array<int>").asNondeterministic()
        self._decode = F.arrow_udf(decode, "string")

    def encode(self, text: Column | str) -> Column:
        """Token ids of a text column."""
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Text of a column of token ids."""
        return self._decode(ids)
