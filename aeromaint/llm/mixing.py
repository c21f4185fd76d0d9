"""Mixing the sources of a corpus by temperature.

A source's weight is its share of all tokens raised to an exponent: 1 keeps
the natural shares, 0 gives every source the same.  The exponent is found by
interval search, as the most even mix that repeats no source more often than
allowed, or the one that reaches a wanted entropy.

The weights are then carried out exactly: each source is read in passes, every
pass a new permutation of its documents, until its part of the token budget is
used.  The streams are dealt into blocks of equal size in which every source
has its weight, so training on any stretch of blocks sees the same mix.

All of it is DataFrame operations; the Spark driver sees a few sums.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromaint.llm.prefix_sums import running_total, slices_for
from aeromaint.llm.tables import stored

FEW_SOURCES = 50_000  # up to here the plan of the sources goes to every executor
WAYS = 16  # the interval is cut into so many parts each time


class Mixture(NamedTuple):
    exponent: float
    budget: float
    weights: DataFrame  # source, tokens, weight, passes


def word_tokens(text: Column) -> Column:
    """A stand-in for the number of tokens: runs of characters without white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def temperature_weights(totals: DataFrame, max_repeats: float = 2.0, target_entropy: float | None = None,
                        budget: float | None = None) -> Mixture:
    """The weights of sources from a stored table (source, tokens), all tokens positive.

    Without a ``budget`` it is the smallest with which every document is used
    at least once.  ``target_entropy`` is a share, 0 to 1, of the largest
    possible entropy; when given, ``max_repeats`` only bounds the search.
    """
    facts = totals.agg(F.sum("tokens").alias("all"), F.min("tokens").alias("least"),
                       F.max("tokens").alias("most"), F.count("*").alias("n")).first()
    if not facts["n"]:
        return Mixture(1.0, 0.0, totals.selectExpr("source", "tokens", "0.0 AS weight", "0.0 AS passes"))
    whole, least, most = (float(facts[x]) for x in ("all", "least", "most"))
    share = F.col("tokens") / whole

    def fits(exponent: float, powers: float, entropy_sum: float) -> bool:
        """Whether the mix is allowed; true from some exponent on."""
        total = budget or _budget(exponent, powers, whole, most)
        repeats = total * (least / whole) ** exponent / powers / least
        entropy = math.log(powers) - exponent * entropy_sum / powers
        even_enough = target_entropy is None or entropy <= target_entropy * math.log(max(2, facts["n"])) + 1e-12
        return even_enough and repeats <= max_repeats * (1 + 1e-9)

    low, high = 0.0, 1.0
    while high - low > 1e-6:
        probes = [low + (high - low) * i / WAYS for i in range(WAYS)]
        sums = totals.agg(*(F.sum(share**a).alias(f"p{i}") for i, a in enumerate(probes)),
                          *(F.sum(share**a * F.log(share)).alias(f"e{i}") for i, a in enumerate(probes))).first()
        right = next((i for i, a in enumerate(probes) if fits(a, sums[f"p{i}"], sums[f"e{i}"])), WAYS)
        if right == 0:
            high = low
            break
        low, high = probes[right - 1], probes[right] if right < WAYS else high
    powers = totals.agg(F.sum(share**high)).first()[0]
    total = budget or _budget(high, powers, whole, most)
    weight = share**high / powers
    return Mixture(high, total, totals.select(
        "source", "tokens", weight.alias("weight"), (weight * total / F.col("tokens")).alias("passes")))


def _budget(exponent: float, powers: float, whole: float, most: float) -> float:
    """Tokens with which the source that is repeated least is used exactly once."""
    return most * powers / (most / whole) ** exponent


def mix_sources(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source",
                text_column: str = "text", max_repeats: float = 2.0, target_entropy: float | None = None,
                budget: float | None = None, block_tokens: int = 1_000_000) -> DataFrame:
    """The rows of ``docs`` repeated and dealt into blocks: ``row`` (all its columns), n_tokens, pass, block.

    ``pass`` counts from 0; ``block`` numbers the blocks in training order, and
    rows of a block may be read in any order.  A document belongs to a block by
    its first token.  Rows without a source form one source.  Empty texts have
    no tokens and ride along in every full pass of their source; a source of
    such texts only is passed on once, in block 0.  ``docs`` should be a
    stored table.  An empty table gives an empty result.
    """
    source = F.col(source_column)
    known = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
        F.xxhash64(id_column, text_column).alias("_row_hash"),
        word_tokens(F.col(text_column)).alias("n_tokens"),
        F.struct(F.coalesce(source.cast("string"), F.lit("")).alias("name"), source.isNull().alias("missing"))
        .alias("_source"))
    per_source = stored(known.groupBy(F.col("_source").alias("source")).agg(
        F.sum("n_tokens").alias("tokens"), F.count("*").alias("rows")), "sources")
    mixture = temperature_weights(per_source.where("tokens > 0"), max_repeats, target_entropy, budget)
    plan = per_source.select("source", "tokens").join(
        mixture.weights.select("source", "weight", "passes"), "source", "left").select(
        F.col("source").alias("_source"), F.col("tokens").alias("_tokens"),
        F.coalesce("weight", F.lit(0.0)).alias("_weight"), F.coalesce("passes", F.lit(1.0)).alias("_passes"))
    size = per_source.agg(F.sum("rows").alias("rows"), F.count("*").alias("sources")).first()
    if size["sources"] <= FEW_SOURCES:
        plan = F.broadcast(plan)

    almost = 1e-9  # a pass that rounding alone begins is none
    copies = known.join(plan, "_source").withColumn("pass", F.explode(F.sequence(
        F.lit(0), F.greatest(F.ceil(F.col("_passes") - almost).cast("int") - 1, F.lit(0)))))
    placed = running_total(copies, ["_source", "pass"], F.xxhash64("pass", "_row_hash"),
                           F.col("n_tokens"), "_before", slices_for(size["rows"] or 0))
    at = F.col("pass") * F.col("_tokens") + F.col("_before")
    block = F.when(F.col("_weight") > 0, F.floor(at / (F.col("_weight") * block_tokens))).otherwise(F.lit(0))
    return placed.where(
        (at < F.col("_passes") * F.col("_tokens") * (1 - almost)) | (F.col("pass") < F.floor(F.col("_passes") + almost))
    ).select("row", "n_tokens", "pass", block.cast("long").alias("block"))
