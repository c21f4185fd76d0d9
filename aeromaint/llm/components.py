"""Connected components of a large set of links, without collecting any group.

Each round points every node at the smallest node around it, first over its
larger neighbours and then over its smaller ones.  The number of links never
grows, and the rounds needed grow with the logarithm of a component's width.
The links of a node that very many others point at stay spread over the tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromaint.llm.busy_keys import look_up
from aeromaint.llm.tables import stored

FEW_LINKS = 300_000  # of two numbers each: every task can hold a table of them


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node with a link; component: its smallest node.

    Links to itself and null ends are ignored; direction and repeats mean
    nothing.  An empty table gives an empty result.
    """
    stars = stored(
        links.where(F.col(a) != F.col(b))  # before the select, whose columns may have the same names
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
        .distinct(),
        "components",
    )
    seen = _summary(stars)
    while seen[0]:
        stars = stored(_smaller_side(_larger_side(stars, seen[0]), seen[0]), "components")
        now = _summary(stars)
        if now == seen:
            break
        seen = now
    return stars


def _summary(stars: DataFrame) -> tuple:
    row = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
    return tuple(row)


def _with_least(links: DataFrame, total: int) -> DataFrame:
    """Every link with ``least``, the smallest node that its ``node`` is linked to."""
    least = links.groupBy("node").agg(F.min("component").alias("least"), F.count("*").alias("links"))
    if total <= FEW_LINKS:  # one join, since the plans of all rounds add up in the driver's memory
        return links.join(F.broadcast(least), "node")
    return look_up(links, least, "node", "links", total)


def _larger_side(stars: DataFrame, total: int) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it; as many links as before."""
    both = stars.union(stars.select("component", "node"))
    return (
        _with_least(both, 2 * total)
        .where("component > node")
        .select(F.col("component").alias("node"), F.least("node", "least").alias("component"))
    )


def _smaller_side(stars: DataFrame, total: int) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest of them."""
    others = (
        _with_least(stars, total)
        .where("component != least")
        .select(F.col("component").alias("node"), F.col("least").alias("component"))
    )
    least = stars.groupBy("node").agg(F.min("component").alias("component"))
    return others.union(least).distinct()
