"""Distributed connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node each node reaches, for links in columns ``u`` and ``v``.

    Alternates two steps until each node points straight at its smallest
    neighbour: first every larger neighbour of a node is pointed at the node's
    smallest neighbour, then every smaller one.  Both need only a grouped
    minimum and a join, so a component is never gathered in one task; the
    minima are written first, which lets adaptive execution split the rows of
    a node with very many neighbours.

    Returns ``node`` and ``component`` for each node that has a link to another
    node.  Repeated links and links of a node to itself are allowed; links with
    a null end are ignored.
    """
    edges = stored(
        links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(),
        "links",
    )
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = stored(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low")), "minima")
        edges = (
            both.join(nearest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        )
        edges = stored(edges, "links")
        nearest = stored(edges.groupBy("u").agg(F.min("v").alias("low")), "minima")
        moved = edges.join(nearest, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = stored(moved.union(nearest.select("u", F.col("low").alias("v"))).distinct(), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _state(edges: DataFrame) -> tuple:
    """A digest of the whole table of links that tells whether a step changed it."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first())
