"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A document's fingerprint has 64 bits; a bit is set when it is set in more
than half of the hashes of the document's word shingles.  Two documents are
linked when their fingerprints differ in few bits, and linked documents form
groups.

Search: a table per segment of the fingerprint lists the fingerprints by the
segment's value.  Each fingerprint looks up, in every table, all values a few
bits from its own, and the full distance of each match is verified.  Where very
many fingerprints share a segment, as in a large group of near copies, the whole
fingerprint takes the place of the segment, so that candidates stay in
proportion to the corpus.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromaint.llm.busy_keys import look_up
from aeromaint.llm.components import connected_components
from aeromaint.llm.tables import stored

BITS = 64
SEED = 42


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of one UTF-8 text as a signed 64-bit integer; 0 without words."""
    import xxhash

    words = (text or b"").lower().split()  # bytes: only A-Z and ASCII white space
    if not words:
        return 0
    width = min(shingle_words, len(words))
    count = len(words) - width + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SEED)),
                         dtype=np.uint64, count=count)
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > count
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of a text column, as a bigint; 0 for null or wordless texts."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(x, shingle_words) for x in texts], dtype="int64")

    return of(text.cast("binary"))


def fingerprint_hex(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def lookups(max_distance: int, segments: int) -> list[tuple[int, int, int]]:
    """(segment, its mask, bits to flip) of every table value that a fingerprint looks up.

    Bits that differ are spread over the segments, so one of the first
    ``max_distance % segments + 1`` holds at most ``max_distance // segments`` of
    them, or one of the others at least one fewer.  Only those balls are searched.
    """
    radius, spare = divmod(max_distance, segments)
    cuts = [BITS * i // segments for i in range(segments + 1)]
    found = []
    for segment, (low, high) in enumerate(itertools.pairwise(cuts)):
        reach = radius if segment <= spare else radius - 1
        for changed in range(reach + 1):
            for flips in itertools.combinations(range(low, high), changed):
                found.append((segment, signed((1 << high) - (1 << low)), signed(sum(1 << x for x in flips))))
    return found


def under_segments(nodes: DataFrame, values: list[tuple[int, int, int]]) -> DataFrame:
    """(segment, value, node, print) for each of ``values``, as ``lookups`` states them."""
    each = F.array(*(F.struct(*map(F.lit, v)) for v in values))
    exploded = nodes.select("node", "print", F.explode(each).alias("at"))
    value = F.col("print").bitwiseAND(F.col("at.col2")).bitwiseXOR(F.col("at.col3"))
    return exploded.select(F.col("at.col1").alias("segment"), value.alias("value"), "node", "print")


def fingerprint_links(nodes: DataFrame, max_distance: int = 2, segments: int = 2,
                      crowd: int = BITS) -> DataFrame:
    """Links (node, other) that connect all fingerprints ``max_distance`` or fewer bits apart.

    ``nodes`` has one row (node, print) for each different fingerprint.  Few
    segments mean long ones, which fewer fingerprints share, but larger balls
    to look up.  Table entries of more than ``crowd`` fingerprints are not
    paired one by one: ``crowded_links`` connects all that look them up.
    """
    if not 0 <= max_distance <= 2 or not 1 <= segments <= BITS:
        raise ValueError("max_distance must be 0, 1 or 2, and segments from 1 to 64")
    values, entry = lookups(max_distance, segments), ["segment", "value"]
    table = under_segments(nodes, [v for v in values if v[2] == 0])
    crowded = table.groupBy(entry).count().where(F.col("count") > crowd).select(entry)
    entries = (
        table.join(crowded, entry, "left_anti")
        .groupBy(entry).agg(F.collect_list(F.struct("node", "print")).alias("members"))
        .unionByName(crowded, allowMissingColumns=True)
    )

    def is_near(member: Column) -> Column:
        distance = F.bit_count(member["print"].bitwiseXOR(F.col("print")))
        return (member["print"] > F.col("print")) & (distance <= max_distance)

    matches = under_segments(nodes, values).join(entries, entry).select(
        "node", "print", F.filter("members", is_near).alias("near"))
    matches = stored(matches.where("near is null or size(near) > 0"), "fingerprint-matches")
    pairs = matches.select("node", F.explode("near.node").alias("other"))
    in_crowds = matches.where("near is null").select("node", "print").distinct()
    return pairs.union(crowded_links(in_crowds, max_distance))


def crowded_links(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Links like those of ``fingerprint_links``, for fingerprints that crowd together.

    Keys are the whole fingerprint with at most one bit changed.  Two
    fingerprints at most two bits apart meet under one, and at most 65 different
    ones meet there.  They are linked to one of them, not to each other.
    """
    flips = [0, *(signed(1 << bit) for bit in range(BITS))] if max_distance else [0]
    keyed = nodes.select("node", "print", F.explode(F.array(*map(F.lit, flips))).alias("flip"))
    keyed = keyed.select("node", "print", F.col("print").bitwiseXOR(F.col("flip")).alias("key"))
    # Two bits apart: any two under a key are linked, so the first one stands
    # for all.  One bit apart: only the fingerprint that equals the key does.
    exact_first = [] if max_distance == 2 else [F.col("print") != F.col("key")]
    under_key = Window.partitionBy("key").orderBy(*exact_first, "node")
    return (
        keyed.select("node", "print", F.first("node").over(under_key).alias("other"),
                     F.first("print").over(under_key).alias("other_print"))
        .where("node != other")
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("other_print"))) <= max_distance)
        .select("node", "other")
    )


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (hex) and ``component_id``.

    ``component_id`` is the smallest id that links reach, the own one included.
    Texts that are null or have no word get fingerprint zero and are grouped
    like any other.  Repeated rows stay repeated.  A row without an id has a
    fingerprint but no component.  Other columns are not read.
    """
    prints = stored(
        docs.select(F.col(id_column).alias("id"),
                    fingerprint(F.col(text_column), shingle_words).alias("print")),
        "fingerprints",
    )
    nodes = stored(prints.groupBy("print").agg(F.min("id").alias("node"), F.count("*").alias("docs")), "fingerprints")
    links = fingerprint_links(nodes.where("node is not null").select("node", "print"), max_distance)
    groups = connected_components(links, "node", "other")
    component = nodes.join(groups, "node", "left").select(
        "print", "docs", F.coalesce("component", "node").alias("component_id"))
    return look_up(prints, component, "print", "docs", prints.count()).select(
        F.col("id").alias(id_column),
        fingerprint_hex(F.col("print")).alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The rows of ``docs`` with one document left of each group: that of the smallest id.

    Of rows that repeat an id one is kept.  Rows without an id stay.
    """
    groups = near_duplicates(docs, id_column, text_column, shingle_words, max_distance)
    first = groups.where(F.col(id_column) == F.col("component_id")).select(id_column).distinct()
    kept = docs.join(first, id_column, "left_semi").dropDuplicates([id_column])
    return kept.select(docs.columns).union(docs.where(F.col(id_column).isNull()))
