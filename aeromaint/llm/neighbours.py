"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each table hashes a vector to a bucket by cutting a few random projections
into cells of equal width.  A near neighbour that is not in the query's own
bucket is probably just across a cell border, so a query also visits the
buckets around its own, likeliest first: the squared distances from the query
to the borders it has to cross estimate how likely each bucket is.  Whatever
the tables return is ranked by exact distance in double precision.

Vectors and probes meet in cells: a bucket with many vectors is cut into
chunks that each get a copy of the bucket's probes, so one frequent vector
does not load one task.  A cell hands on at most ``k`` results a probe.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeromaint.llm.tables import stored

CHUNK = 20_000


class BucketTables:
    """Random projections of ``tables`` hash tables, the same in every process."""

    def __init__(self, dimension: int, scale: float, tables: int, projections: int,
                 cell_width: float, probes: int, seed: int) -> None:
        random = np.random.default_rng(seed)
        self.width = cell_width * scale
        self.directions = random.normal(size=(tables, dimension, projections))
        self.shifts = random.uniform(0, self.width, size=(tables, projections))
        self.steps = np.array(list(itertools.product((0, -1, 1), repeat=projections)))
        self.probes = min(probes, len(self.steps))

    def cells(self, table: int, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's cell per projection and how far into it the vector lies (0 to 1)."""
        at = (vectors @ self.directions[table] + self.shifts[table]) / self.width
        cell = np.floor(at)
        return cell.astype(np.int64), at - cell

    @staticmethod
    def bucket(cells: np.ndarray) -> np.ndarray:
        """One number for the cells of all projections; wraps around like a hash."""
        code = np.zeros(cells.shape[:-1], dtype=np.uint64)
        for column in range(cells.shape[-1]):
            code = code * np.uint64(0x9E3779B97F4A7C15) + cells[..., column].astype(np.uint64)
        return code.view(np.int64)

    def visits(self, table: int, queries: np.ndarray) -> np.ndarray:
        """The buckets each query visits, by falling estimated chance of success."""
        cell, inside = self.cells(table, queries)
        to_border = np.stack([np.zeros_like(inside), (1 - inside) ** 2, inside**2], axis=2)
        cost = sum(to_border[:, i, self.steps[:, i]] for i in range(self.steps.shape[1]))
        order = np.argsort(cost, axis=1, kind="stable")[:, : self.probes]
        return self.bucket(cell[:, None, :] + self.steps[order])


def _nearest(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, own: np.ndarray,
             k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query position, ids, distances) of each query's ``k`` nearest, ties to smaller ids.

    An id with several vectors counts once, with its nearest.
    """
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    first = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])  # where each id begins
    squares = (vectors**2).sum(axis=1)
    for begin in range(0, len(queries), 256):
        some = queries[begin:begin + 256]
        rough = squares - 2 * (some @ vectors.T) + (some**2).sum(axis=1)[:, None]
        rough[own[begin:begin + 256][:, None] == ids] = np.inf
        by_id = rough if len(first) == len(ids) else np.minimum.reduceat(rough, first, axis=1)
        kth = min(k, len(first)) - 1
        bound = np.partition(by_id, kth, axis=1)[:, kth]
        slack = 1e-9 * (1 + squares.max())  # what rounding can hide from the rough distance
        for row, (line, limit) in enumerate(zip(rough, bound)):
            near = np.flatnonzero((line <= limit + slack) & np.isfinite(line))
            exact = np.sqrt(((vectors[near] - some[row]) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], exact))
            best = best[np.sort(np.unique(ids[near][best], return_index=True)[1])[:k]]
            yield begin + row, ids[near][best], exact[best]


def nearest_neighbours(vectors: DataFrame, is_query, id_column: str = "vec_id",
                       vector_column: str = "embedding", k: int = 10, tables: int = 4,
                       projections: int = 6, cell_width: float = 2.0, probes: int = 56,
                       seed: int = 42) -> DataFrame:
    """The ``k`` nearest found for each row where the condition ``is_query`` holds.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance;
    ties go to the smaller id.  Candidates are all other ids.  Vectors that are
    null, zero, or hold a null or a value that is not finite take no part, nor
    do rows without an id.  All vectors must have one length.  A query for which
    the buckets held fewer than ``k`` others is searched again over all vectors.

    ``cell_width`` is in units of the vectors' typical length.  More tables or
    probes find more of the true neighbours and visit more candidates.
    """
    spark = vectors.sparkSession
    value = F.col(vector_column).cast("array<double>")
    valid = vectors.select(F.col(id_column).cast("long").alias("id"), value.alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("is_query")).where(
        F.col("id").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < F.lit(math.inf)) & ~F.isnan(x))
        & F.exists("vector", lambda x: x != 0))
    valid = stored(valid, "vectors")
    facts = valid.agg(F.count("*").alias("n"), F.min(F.size("vector")).alias("shortest"),
                      F.max(F.size("vector")).alias("dimension"),
                      F.avg(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("square")).first()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if facts["n"] < 2:
        return empty
    if facts["shortest"] != facts["dimension"]:
        raise ValueError("vectors differ in length")
    made = BucketTables(facts["dimension"], math.sqrt(facts["square"]), tables, projections,
                        cell_width, probes, seed)

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                some = batch.slice(begin, 1000)
                yield some, some.column("vector").flatten().to_numpy().reshape(len(some), -1)

    def as_rows(table, bucket, ids, values: np.ndarray) -> pa.RecordBatch:
        packed = pa.array([row.tobytes() for row in np.ascontiguousarray(values, dtype="<f8")], pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array(table, pa.int32()), pa.array(bucket, pa.int64()), pa.array(ids, pa.int64()), packed],
            names=["table", "bucket", "id", "vector"])

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, values in blocks(batches):
            ids = some.column("id").to_numpy()
            for table in range(tables):
                yield as_rows(np.full(len(ids), table), made.bucket(made.cells(table, values)[0]), ids, values)

    def visited(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, values in blocks(batches):
            ids = some.column("id").to_numpy()
            for table in range(tables):
                buckets = made.visits(table, values)
                for column in range(buckets.shape[1]):
                    yield as_rows(np.full(len(ids), table), buckets[:, column], ids, values)

    schema = "table int, bucket long, id long, vector binary"
    queries = valid.where("is_query").select("id", "vector")
    index = valid.select("id", "vector").mapInArrow(hashed, schema)
    large = (valid.select("id", "vector").mapInArrow(hashed, schema).groupBy("table", "bucket").count()
             .where(F.col("count") > CHUNK)
             .select("table", "bucket", F.ceil(F.col("count") / CHUNK).alias("chunks")))
    large = stored(large, "buckets")
    n_cells = max(24, -(-facts["n"] * tables // CHUNK))
    cell = F.pmod(F.xxhash64("table", "bucket", "chunk"), F.lit(n_cells)).alias("cell")
    chunks = F.coalesce("chunks", F.lit(1))
    index = (index.join(large, ["table", "bucket"], "left")
             .withColumn("chunk", F.pmod(F.xxhash64("id"), chunks))
             .select(cell, F.xxhash64("table", "bucket", "chunk").alias("place"), "id", "vector"))
    probing = (queries.mapInArrow(visited, schema).join(large, ["table", "bucket"], "left")
               .withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)))
               .select(cell, F.xxhash64("table", "bucket", "chunk").alias("place"), "id", "vector"))
    found = stored(_ranked(_search(probing, index, k), k), "neighbours")

    enough = min(k, facts["n"] - 1)
    served = found.groupBy("query_id").count().where(F.col("count") >= enough).select(F.col("query_id").alias("id"))
    missed = stored(queries.join(served, "id", "left_anti"), "queries")
    if missed.isEmpty():
        return found
    # These few are compared with every vector, a block at a time.
    n_blocks = max(1, -(-facts["n"] // CHUNK))
    to_bytes = _vector_bytes()
    everything = valid.select(F.pmod(F.xxhash64("id"), F.lit(n_blocks)).alias("cell"), F.lit(0).cast("long").alias("place"),
                              "id", to_bytes("vector").alias("vector"))
    asked = missed.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))).alias("cell"),
                          F.lit(0).cast("long").alias("place"), "id", to_bytes("vector").alias("vector"))
    rest = _ranked(_search(asked, everything, k), k)
    return found.join(missed.select(F.col("id").alias("query_id")), "query_id", "left_anti").select(rest.columns).union(rest)


def _vector_bytes():
    @F.pandas_udf("binary")
    def to_bytes(vectors: pd.Series) -> pd.Series:
        return vectors.map(lambda x: np.asarray(x, dtype="<f8").tobytes())

    return to_bytes


def _search(probes: DataFrame, index: DataFrame, k: int) -> DataFrame:
    """(query_id, vec_id, score): the ``k`` nearest to each probe within its place."""

    def in_cell(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        queries, vectors, scores = [], [], []
        held = there.groupby("place").indices
        for place, rows in asked.groupby("place").indices.items():
            if place not in held:
                continue
            some, among = asked.iloc[rows], there.iloc[held[place]]
            matrix = [np.frombuffer(b"".join(x["vector"]), "<f8").reshape(len(x), -1) for x in (some, among)]
            own = some["id"].to_numpy()
            for row, ids, distances in _nearest(*matrix, among["id"].to_numpy(), own, k):
                queries.append(np.full(len(ids), own[row]))
                vectors.append(ids)
                scores.append(distances)
        none = [np.array([], dtype=np.int64)]
        return pd.DataFrame({"query_id": np.concatenate(queries or none), "vec_id": np.concatenate(vectors or none),
                             "score": np.concatenate(scores or none).astype(float)})

    return probes.groupBy("cell").cogroup(index.groupBy("cell")).applyInPandas(
        in_cell, "query_id long, vec_id long, score double")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` best of all tables, a neighbour found twice counting once."""
    once = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
