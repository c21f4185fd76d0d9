"""Shared lines against a plain count over all documents."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aeromaint.llm import line_dedup

SPACE = " \t\n\v\f\r"


def brute_force(docs, least_length=20, least_documents=3):
    holders = defaultdict(set)

    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))

    for doc, text in docs:
        for line in (text or "").split("\n"):
            if doc is not None and len(key(line)) >= least_length:
                holders[key(line)].add(doc)
    result = []
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [line for line in lines
                if doc is None or len(holders[key(line)]) < least_documents or max(holders[key(line)]) == doc]
        result.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(result, key=str)


def made_up_documents(seed, n):
    rng = random.Random(seed)
    common = ["The same footer stands below every page.", "  the SAME footer stands below every page.\t",
              "Überall steht dieselbe Fußzeile.", "ÜBERALL STEHT DIESELBE FUSSZEILE.", "short", "", "nineteen characters", "twenty characters ok"]
    rare = [f"A line that a few documents share, number {i}." for i in range(n // 3)]
    docs = []
    for doc in range(n):
        lines = [rng.choice(common) for _ in range(rng.randrange(6))] + rng.choices(rare, k=rng.randrange(4))
        lines += [f"Only document {doc} says this, once or twice."] * rng.randrange(3)
        rng.shuffle(lines)
        docs.append((doc, "\n".join(lines)))
    return docs


@pytest.mark.parametrize("partitions", [1, 8, 40])
def test_lines_kept_equal_a_plain_count(spark, partitions):
    docs = made_up_documents(partitions, 300)
    docs += [(None, docs[0][1]), (None, None), (400, None), (401, ""), (5, docs[5][1]), (6, "another text under a known id\n" + docs[7][1])]
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, doc string, n_lines int")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = [tuple(r) for r in line_dedup.drop_shared_lines(frame).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(got, key=str) == brute_force(docs)


@pytest.mark.parametrize("rows_at_once", [1, 2, 3, 7, 1000])
@pytest.mark.parametrize("least", [2, 3, 5])
def test_batches_and_ends_of_tasks_change_nothing(rows_at_once, least):
    rng = random.Random(rows_at_once)
    rows = sorted({(rng.randrange(12), -rng.randrange(9)) for _ in range(90)})
    lost, left_open = set(), defaultdict(set)
    for task in (rows[:25], rows[25:31], rows[31:]):
        stream, enough = line_dedup.LineStream(least), {}
        found = []
        for i in range(0, len(task), rows_at_once):
            part = task[i:i + rows_at_once]
            table = pa.table({
                "high": [r[0] for r in part], "low": [0] * len(part), "doc": [-r[1] for r in part],
                "version": [r[0] for r in part], "places": pa.array([[0]] * len(part), pa.list_(pa.int32()))})
            found += stream.settle(table).to_pylist()
            assert len(stream.waiting) <= least
        found += stream.settle(table.slice(0, 0), last=True).to_pylist()
        for row in found:
            if row["high"] is None:
                lost.add((row["version"], row["doc"]))
            else:
                left_open[row["high"]].add((row["doc"], row["enough"]))
    for line, docs in left_open.items():
        if any(enough for _, enough in docs) or len({d for d, _ in docs}) >= least:
            lost |= {(line, doc) for doc, _ in docs if doc < max(d for d, _ in docs)}
    holders = defaultdict(set)
    for line, doc in rows:
        holders[line].add(-doc)
    want = {(line, d) for line, docs in holders.items() if len(docs) >= least for d in docs if d < max(docs)}
    assert lost == want


def test_no_documents(spark):
    assert line_dedup.drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_bitmaps_hold_only_documents_that_lose_lines(spark):
    line = "This line stands in every one of the documents."
    docs = spark.createDataFrame([(i, f"{i}\n{line}\n{line}") for i in range(5)], "doc_id long, text string")
    bitmaps = line_dedup.line_bitmaps(docs).orderBy("doc").collect()
    assert [(r["doc"], r["n_dropped"]) for r in bitmaps] == [(i, 2) for i in range(4)]
    assert line_dedup.drop_shared_lines(docs).where(F.col("text").contains(line)).count() == 1
