"""Connected components of a link table, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it reaches (``component``), for the nodes of ``links`` (``a``, ``b``: long).

    Two contractions alternate until nothing changes: every node's larger
    neighbours move to the smallest node around it, then its smaller ones do.
    The minimum is pre-aggregated, and the joins meet it as a stored table, so
    that adaptive execution can split a node with very many links.  Links of a
    node to itself keep it in the result; null ends are ignored.
    """
    shared_dir(links.sparkSession)
    links = links.select("a", "b").where("a is not null and b is not null")
    alone = links.where("a = b").select(F.col("a").alias("node"))
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = _state(edges)
    while state[0]:
        edges = _small_star(_large_star(edges))
        before, state = state, _state(edges)
        if state == before:
            break
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select("b").union(alone.select("node")).distinct().select(F.col("b").alias("node"))
    roots = roots.join(nodes, "node", "left_anti").withColumn("component", F.col("node"))
    return nodes.union(roots)


def _state(edges: DataFrame) -> tuple:
    """Number and order-free checksum of the links."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")).checkpoint()
    return edges.select(F.col("b").alias("a"), F.col("a").alias("far")).join(low, "a").select(
        F.col("far").alias("a"), F.col("low").alias("b")).distinct().checkpoint()


def _small_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("a").agg(F.min("b").alias("low")).checkpoint()
    moved = edges.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low).distinct().checkpoint()
