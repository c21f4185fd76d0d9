"""SimHash groups, components and neighbours against brute force."""

import itertools
import math
import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from aeromaint.llm import busy_keys, components, neighbours, simhash

WORDS = [f"word{i}" for i in range(300)]


def smallest_reachable(nodes, linked):
    group = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_components_of_chains_rings_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (101, 102), (102, 100)] + [(200, x) for x in range(201, 260)]
    links += [(5, 5), (100, 101), (None, 3)]
    random.Random(1).shuffle(links)
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b")
    got = {r["node"]: r["component"] for r in found.collect()}
    want = {i: 1 for i in range(2, 41)} | {101: 100, 102: 100} | {x: 200 for x in range(201, 260)}
    assert {k: v for k, v in got.items() if k != v} == want


def test_components_whatever_the_columns_are_called(spark):
    links = [(1, 2), (3, 2), (3, 4), (9, 8), (6, 6)]
    for a, b in [("node", "other"), ("other", "node"), ("component", "node")]:
        found = components.connected_components(spark.createDataFrame(links, f"{a} long, {b} long"), a, b)
        assert {tuple(r) for r in found.select("node", "component").collect()} == {(2, 1), (3, 1), (4, 1), (9, 8)}


def test_lookup_with_a_key_of_most_rows(spark):
    keys = [7] * 3000 + list(range(10, 2010)) + [None, 5000]
    rows = spark.createDataFrame(list(enumerate(keys)), "row long, key long")
    table = rows.where("key < 2000").groupBy("key").agg(F.count("*").alias("n"), F.max(F.col("key") * 2).alias("double"))
    found = busy_keys.look_up(rows, table, "key", "n", rows.count())
    assert sorted((r["row"], r["double"]) for r in found.collect()) == [
        (row, key * 2) for row, key in enumerate(keys) if key is not None and key < 2000]
    joins = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in joins and joins.count("strategy=broadcast") == 2


def test_components_of_a_large_star_beside_pairs(spark):
    links = [(1, x) for x in range(3, 3000)] + [(x, x + 1) for x in range(4001, 6001, 2)] + [(2999, 0)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b")
    got = {r["node"]: r["component"] for r in found.collect() if r["node"] != r["component"]}
    assert got == {x: 0 for x in (1, *range(3, 3000))} | {x + 1: x for x in range(4001, 6001, 2)}


def test_rounds_over_few_links_take_one_join(spark, monkeypatch):
    pairs = [(x, 1) for x in range(2, 2000)] + [(1999, 0)]
    links = spark.createDataFrame(pairs, "node long, component long")
    joins = components._with_least(links, len(pairs))._jdf.queryExecution().optimizedPlan().toString()
    assert joins.count("Join ") == joins.count("strategy=broadcast") == 1
    monkeypatch.setattr(components, "FEW_LINKS", 0)  # as with many links
    found = components.connected_components(links, "node", "component")
    assert {tuple(r) for r in found.select("node", "component").collect()} == {(x, 0) for x in range(1, 2000)}


def test_components_of_no_links(spark):
    assert components.connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_links_connect_what_is_near(spark):
    random.seed(3)
    prints = {0: 0, 1: -1}
    for node in range(2, 60):
        near = random.choice(list(prints.values()))
        for _ in range(random.choice((1, 2, 3, 20))):
            near ^= 1 << random.randrange(64)
        near &= (1 << 64) - 1
        prints[node] = near - (1 << 64) if near >> 63 else near
    nodes = {p: n for n, p in reversed(prints.items())}
    frame = spark.createDataFrame([(n, p) for p, n in nodes.items()], "node long, print long")
    bits = {n: p & ((1 << 64) - 1) for p, n in nodes.items()}
    # (distance, segments, largest table entry that is paired one by one)
    for distance, segments, crowd in [(0, 2, 64), (1, 2, 64), (1, 2, 1), (2, 1, 64), (2, 2, 64), (2, 2, 3), (2, 2, 0),
                                      (2, 3, 64), (2, 5, 4)]:
        links = simhash.fingerprint_links(frame, distance, segments, crowd).collect()
        assert all((bits[r["node"]] ^ bits[r["other"]]).bit_count() <= distance for r in links)
        want = smallest_reachable(sorted(bits), lambda a, b: (bits[a] ^ bits[b]).bit_count() <= distance)
        pairs = {(r["node"], r["other"]) for r in links} | {(r["other"], r["node"]) for r in links}
        assert smallest_reachable(sorted(bits), lambda a, b: (a, b) in pairs) == want


def test_lookups_reach_every_near_fingerprint():
    for distance, segments, count in [(2, 1, 2081), (2, 2, 34), (2, 3, 3), (2, 4, 3), (1, 2, 2), (1, 1, 65)]:
        values = simhash.lookups(distance, segments)
        assert len(values) == len(set(values)) == count
        for flips in itertools.combinations(range(0, 64, 3), distance):
            other = sum(1 << bit for bit in flips)
            assert any((other & mask) == flip for _, mask, flip in
                       ((s, m & (2**64 - 1), f & (2**64 - 1)) for s, m, f in values))


def test_fingerprint_bits_by_counting(spark):
    texts = ["One  two\tTHREE four", "a b", "word", "x y z " * 50, "\u00c9t\u00e9 \u00a0 was WARM", "1 2 3 4 5"]
    for text in texts:
        words = [w for w in re.split("[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
        width = min(3, len(words))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + width]).encode(), 42) for i in range(len(words) - width + 1)]
        want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash.text_fingerprint(text.encode(), 3) & (2**64 - 1) == want


def test_near_copies_share_a_group_and_odd_texts_do_not_fail(spark, documents):
    random.seed(4)
    long_text = " ".join(random.choices(WORDS, k=3000))
    other = " ".join(random.choices(WORDS, k=400))
    docs = documents([long_text, other, long_text + " end", None, "", " \t\n", other.upper(), "one", "One"])
    docs = docs.union(docs.where("doc_id = 1"))
    rows = simhash.near_duplicates(docs).collect()
    got = {r["doc_id"]: r for r in rows}
    assert len(rows) == 10
    assert [got[i]["component_id"] for i in range(9)] == [0, 1, 0, 3, 3, 3, 1, 7, 7]
    assert got[3]["fingerprint"] == "0" * 16
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 3, 7]


def test_no_documents_have_no_groups(spark, documents):
    assert simhash.near_duplicates(documents(["a"]).where("false")).count() == 0


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def test_neighbours_have_exact_distances_and_high_recall(spark):
    random_numbers = np.random.default_rng(5)
    centres = random_numbers.normal(size=(20, 16))
    points = (centres[random_numbers.integers(20, size=1500)] + 0.3 * random_numbers.normal(size=(1500, 16))).astype("f4")
    frame = vectors(spark, [(i, p.tolist(), 0) for i, p in enumerate(points)])
    rows = neighbours.nearest_neighbours(frame, F.col("vec_id") % 50 == 0, k=10).collect()
    exact = points.astype(float)
    hits = 0
    for query in range(0, 1500, 50):
        found = sorted((r for r in rows if r["query_id"] == query), key=lambda r: r["rank"])
        distances = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        assert [r["rank"] for r in found] == list(range(1, 11))
        assert all(math.isclose(r["score"], distances[r["vec_id"]], abs_tol=1e-12) for r in found)
        distances[query] = np.inf
        hits += len({r["vec_id"] for r in found} & set(np.argsort(distances)[:10].tolist()))
    assert hits >= 0.9 * len(rows)


def test_small_odd_and_tied_vectors(spark):
    rows = [(0, [1.0, 0.0], 0), (3, [0.0, 1.0], 0), (2, [0.0, 1.0], 0), (1, [0.0, 1.0], 0), (4, [-9.0, 0.0], 0),
            (5, None, 0), (6, [0.0, 0.0], 0), (7, [float("nan"), 1.0], 0), (8, [None, 1.0], 0), (100, None, 0)]
    found = neighbours.nearest_neighbours(vectors(spark, rows), F.col("vec_id") % 100 == 0, k=10).collect()
    assert [(r["query_id"], r["vec_id"]) for r in sorted(found, key=lambda r: r["rank"])] == [(0, 1), (0, 2), (0, 3), (0, 4)]
    assert neighbours.nearest_neighbours(vectors(spark, rows[:1]), F.lit(True)).count() == 0


def test_an_id_with_many_vectors_takes_one_place(spark):
    rows = [(0, [1.0, 0.0], 0)] + [(1, [1.0, 0.01 + i / 1000], 0) for i in range(15)]
    rows += [(i, [1.0, i / 10], 0) for i in range(2, 14)]
    found = neighbours.nearest_neighbours(vectors(spark, rows), F.col("vec_id") == 0, k=10).collect()
    assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"])] == list(range(1, 11))
    assert math.isclose(min(r["score"] for r in found), 0.01, abs_tol=1e-6)
