"""The fitted tree as plain column expressions, with the conditions behind each answer.

A tree has few leaves.  Each becomes one interval per feature, and a row belongs
to the leaf whose intervals hold its features, so answers and reasons come out
of one expression that Spark compiles, without the model.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromaint import schema as S
from aeromaint.operators import model as MD

BOUND_NAMES = {"FH": "fh", "FC": "fc", "DM": "dm", "SensorAVG": "sensor"}


@dataclass
class Leaf:
    """A verdict, the share of Maintenance behind it, and the tightest bounds on the way to it."""

    verdict: str
    p_maintenance: float
    above: dict[str, float] = field(default_factory=dict)  # feature > bound
    upto: dict[str, float] = field(default_factory=dict)  # feature <= bound

    def holds(self) -> Column:
        met = F.lit(True)
        for feature, bound in self.above.items():
            met = met & (F.col(feature) > bound)
        for feature, bound in self.upto.items():
            met = met & (F.col(feature) <= bound)
        return met

    def values(self) -> Column:
        def bound(side: dict[str, float], feature: str) -> Column:
            return F.lit(side.get(feature)).cast("double")

        return F.struct(
            F.lit(self.verdict).alias(MD.VERDICT), F.lit(self.p_maintenance).alias("p_maintenance"),
            *(bound(side, feature).alias(f"{name}_{kind}") for feature, name in BOUND_NAMES.items()
              for kind, side in (("above", self.above), ("upto", self.upto))))


def leaves(rules: DataFrame, labels: list[str]) -> list[Leaf]:
    """The leaves of ``tree_rules``, from left to right.  A tree of depth 5 has at most 32."""
    nodes = {row["node_id"]: row for row in rules.collect()}
    found, waiting = [], [(0, {}, {})]
    while waiting:
        at, above, upto = waiting.pop()
        node = nodes[at]
        if node["is_leaf"]:
            shares = dict(zip(labels, node["label_shares"]))
            found.append(Leaf(node[MD.VERDICT], shares.get(S.MAINTENANCE, 0.0), above, upto))
            continue
        # Deeper conditions on one side of a feature are always the tighter ones.
        bound = {node["feature"]: node["threshold"]}
        waiting.append((node["right_child"], above | bound, upto))
        waiting.append((node["left_child"], above, upto | bound))
    return found


def explain(rows: DataFrame, tree: list[Leaf]) -> DataFrame:
    """Adds the tree's verdict, ``p_maintenance`` and the bounds that led to them.

    ``rows`` carry the four features, none of them null.
    """
    first, *others = tree
    reason = F.when(first.holds(), first.values())
    for leaf in others:
        reason = reason.when(leaf.holds(), leaf.values())
    return rows.withColumn("_reason", reason).select(*rows.columns, "_reason.*")
