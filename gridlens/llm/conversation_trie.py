"""A prefix trie of conversations: which openings they share, and how many tokens that would save.

The trie is built as a burst trie.  Conversations lie in containers below the trie's
head, the few nodes that are built one level at a time.  A container with too many
turns bursts: its node joins the head, and its conversations move into new containers
by their next turn.  The containers that remain are spread over the cluster, sorted,
and swept once to give their nodes.  Equal conversations are counted first and go
through as one, so that no number of copies makes a container burst.

Turns are known by a 128-bit checksum of role and text; null is like empty.  Turns go
by number, null first, and turns of one number in a fixed order.  Rows without a
conversation id are left out.  One conversation's checksums, 20 bytes a turn, are held
in one row; its texts are not.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.workers import prepare_workers
from gridlens.session import shared_dir

#: Turns in a container that one task sweeps.
CONTAINER = 200_000
#: Ids that are sorted in one piece to make a digest.
PIECE = 65_536
NODE = "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ending binary"


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, the checksums of its turns in order (``ids``), their numbers of words, and a checksum of all (``ending``).

    ``conversations`` may list more ids; those without turns have an empty path.
    """
    role, text = (F.coalesce(x, F.lit("")) for x in ("role", "text"))
    # The length keeps role and text apart.
    turn = F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text).cast("binary")))
    n_words = F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""))
    rows = turns.where("conv_id is not null").select("conv_id", F.struct("turn", role.alias("role"), turn.alias("id"), n_words.alias("words")).alias("x"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    rows = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("x")).alias("x"))
    every = F.array_join(F.transform("x", lambda x: F.hex(x["id"])), "")
    return rows.select("conv_id", F.col("x.id").alias("ids"), F.col("x.words").alias("words"), F.unhex(F.md5(every.cast("binary"))).alias("ending"))


def trie(found: DataFrame, container: int = CONTAINER) -> DataFrame:
    """The nodes of the trie of ``paths``, known by ``depth`` and their smallest member ``conv_id``.

    ``n_convs`` conversations start with a node's turns; ``ending`` is the checksum of those
    that have no more turns, null if there are none.  ``n_leaves`` counts the childless nodes
    of its subtree and ``saved_tokens`` the words that need not be repeated in it, both with
    the node itself.  Without conversations there are no nodes.
    """
    spark = found.sparkSession
    shared_dir(spark)
    prepare_workers(spark)
    waiting = found.groupBy("ending").agg(F.min("conv_id").alias("conv"), F.count("*").alias("n"), F.any_value("ids").alias("ids"),
                                          F.any_value("words").alias("words"))
    waiting = waiting.select("*", F.lit(0).alias("at"), F.lit(b"").alias("head"),
                             F.array().cast("array<struct<head:binary,conv:long>>").alias("above")).checkpoint()
    heads, containers = [], []
    while not waiting.isEmpty():
        oversized = (F.count("*") > 1) & (F.sum(F.size("ids") - F.col("at")) > container) | (F.max("at") == 0)
        burst = waiting.groupBy("head").agg(
            oversized.alias("burst"), F.min("conv").alias("top"), F.sum("n").alias("members"), F.max("at").alias("depth"),
            F.max(F.when(F.size("ids") == F.col("at"), F.col("ending"))).alias("stop"),
            F.max(F.get("words", F.col("at") - 1)).alias("last"), F.any_value("above").alias("trail")).where("burst").checkpoint()
        heads.append(burst)
        containers.append(waiting.join(burst, "head", "left_anti"))
        below = F.concat("above", F.array(F.struct("head", F.col("top").alias("conv"))))
        waiting = waiting.where("size(ids) > at").join(burst.select("head", "top"), "head").select(
            "ending", "conv", "n", "ids", "words", (F.col("at") + 1).alias("at"), F.md5(F.concat("head", F.get("ids", "at"))).cast("binary").alias("head"),
            below.alias("above")).checkpoint()
    if not heads:
        return spark.createDataFrame([], NODE)
    rows = reduce(DataFrame.union, containers).repartition("head").sortWithinPartitions("head", "ids")
    swept = rows.mapInArrow(_sweep, f"{NODE}, above array<binary>").checkpoint()
    return swept.drop("above").union(_head_nodes(reduce(DataFrame.union, heads), swept.where("above is not null")))


def _head_nodes(heads: DataFrame, tops: DataFrame) -> DataFrame:
    """The nodes of the head, with the sums of everything below them; ``tops`` are the containers' own nodes."""
    own = (F.col("members") - 1) * F.coalesce("last", F.lit(0))
    parts = tops.select("above", "n_leaves", "saved_tokens").union(heads.select("trail.head", F.lit(0), own))
    each = parts.select(F.posexplode("above").alias("place", "head"), F.size("above").alias("depth"), "n_leaves", "saved_tokens")
    sums = each.groupBy("head").agg(F.count(F.when(F.col("place") == F.col("depth") - 1, 1)).alias("n_children"),
                                    F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved"))
    return heads.join(sums, "head", "left").select(
        F.col("top").alias("conv_id"), "depth", F.get("trail", F.size("trail") - 1)["conv"].alias("parent_conv_id"),
        F.col("members").alias("n_convs"), F.coalesce("n_children", F.lit(0)).alias("n_children"), F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
        (F.coalesce("saved", F.lit(0)) + own).alias("saved_tokens"), F.col("stop").alias("ending"))


class _Node:
    """A node whose conversations are still being read."""

    def __init__(self, turn: bytes, words: int, depth: int):
        self.turn, self.words, self.depth = turn, words, depth
        self.conv, self.n, self.leaves, self.saved, self.ending, self.children = None, 0, 0, 0, None, []

    def add(self, conv: int, n: int) -> None:
        self.conv, self.n = conv if self.conv is None else min(conv, self.conv), self.n + n

    def row(self) -> list:
        return [self.conv, self.depth, None, self.n, len(self.children), self.leaves, self.saved, self.ending, None]


def _sweep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of sorted containers; a node is complete when a path leaves it."""
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ending", "above"]
    kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 5, pa.binary(), pa.list_(pa.binary())]
    done, open_nodes, head, above = [], [], None, None

    def close(keep: int) -> None:
        while len(open_nodes) > keep:
            node = open_nodes.pop()
            node.leaves, node.saved = node.leaves or 1, node.saved + (node.n - 1) * node.words
            for child in node.children:
                child[2] = node.conv
            done.extend(node.children)
            if open_nodes:
                parent = open_nodes[-1]
                parent.add(node.conv, node.n)
                parent.leaves, parent.saved = parent.leaves + node.leaves, parent.saved + node.saved
                parent.children.append(node.row())
            else:
                done.append(node.row())
                done[-1][2], done[-1][8] = above[-1]["conv"], [x["head"] for x in above]

    def batch() -> pa.RecordBatch:
        columns = zip(*done) if done else [[]] * len(names)
        out = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
        done.clear()
        return out

    for part in batches:
        for i in range(part.num_rows):
            row = {name: part[name][i].as_py() for name in ("head", "at", "conv", "n", "ending", "ids", "words")}
            ids, start = row["ids"], row["at"] - 1
            if row["head"] != head:
                close(0)
                head, above = row["head"], part["above"][i].as_py()
            same = 0
            while same < len(open_nodes) and start + same < len(ids) and open_nodes[same].turn == ids[start + same]:
                same += 1
            close(same)
            open_nodes.extend(_Node(ids[k], row["words"][k], k + 1) for k in range(start + same, len(ids)))
            open_nodes[-1].add(row["conv"], row["n"])
            open_nodes[-1].ending = row["ending"]
            if len(done) >= 10_000:
                yield batch()
    close(0)
    yield batch()


def digests(found: DataFrame) -> DataFrame:
    """For each ``ending`` the SHA-256 of its conversation ids, ascending and joined by commas.

    Ids are sorted and joined piece by piece.  Only the pieces' texts pass through one task
    for each ending, one after the other, since a digest has to read them in order.
    """
    prepare_workers(found.sparkSession)
    pieces = found.groupBy("ending", F.floor(F.col("conv_id") / PIECE).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return pieces.repartition("ending").sortWithinPartitions("ending", "piece").mapInArrow(_digest, "ending binary, sha256 string")


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ending, digest = None, None
    for part in batches:
        done = []
        for own, ids in zip(part["ending"], part["ids"]):
            if own.as_py() != ending:
                if digest:
                    done.append((ending, digest.hexdigest()))
                ending, digest = own.as_py(), hashlib.sha256(ids.as_py().encode())
            else:
                digest.update(b"," + ids.as_py().encode())
        yield _digest_rows(done)
    if digest:
        yield _digest_rows([(ending, digest.hexdigest())])


def _digest_rows(rows: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[0] for x in rows], pa.binary()), pa.array([x[1] for x in rows], pa.string())], ["ending", "sha256"])
