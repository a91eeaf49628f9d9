"""Shuffles that hold up when one key has a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def salted_join(many: DataFrame, few: DataFrame, keys: list[str], spread: str, how: str = "inner", salts: int = 16) -> DataFrame:
    """Join ``many`` with ``few``, which has one row for each key.

    Rows of one key are dealt over ``salts`` tasks by the value of ``spread``.
    """
    salted = few.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    dealt = many.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(salts)).cast("int"))
    return dealt.join(salted, [*keys, "_salt"], how).drop("_salt")


def connected_components(edges: DataFrame) -> DataFrame:
    """For each node of the edges (``a``, ``b``) the smallest node linked to it, as (``node``, ``component``).

    Nodes are linked to the smallest neighbour again and again (first by larger
    neighbours, then by smaller ones) until each component is a star. The number
    of passes grows with the logarithm of a component's width. Each pass is
    checkpointed.
    """

    def to_smallest(pairs: DataFrame, larger: bool) -> DataFrame:
        least = pairs.groupBy("a").agg(F.min("b").alias("least"))
        least = least.withColumn("least", F.least("a", "least"))
        linked = salted_join(pairs, least, ["a"], "b")
        kept = linked.where("b > a") if larger else linked
        out = kept.select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not larger:
            out = out.union(least.select("a", F.col("least").alias("b")))
        return out.where("a <> b").distinct()

    now = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    seen = None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
        seen = state
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        now = to_smallest(to_smallest(both, True), False).checkpoint()
