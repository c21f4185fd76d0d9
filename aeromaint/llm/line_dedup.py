"""Lines that many documents share, kept in one document only.

Every line long enough becomes a row of a 128-bit hash, the document and the
line's places in it; no text is moved.  The rows are sorted by hash and then by
document, last one first, and dealt out in that order.  A task streams its rows:
the first document under a hash keeps the line, the others lose it once enough
of them have been seen.  A very frequent line may fill several tasks.  What a
task cannot settle alone, because the rows of a hash go on in the next task, it
leaves open, at most two documents at either end, and a second small step
settles those.  The result is a compressed bitmap of kept lines per document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from aeromaint.llm.tables import stored

# UTF-8 bytes that continue a character.
CONTINUATION = bytes(range(0x80, 0xC0))
BATCH_LINES = 50_000

LINES = "high long, low long, doc long, version long, places array<int>"
VERDICTS = "doc long, version long, places array<int>, high long, low long, enough boolean"


def line_keys(text: bytes, least_length: int) -> dict[bytes, list[int]]:
    """The places of each line of at least ``least_length`` characters, ends stripped and A-Z lower-cased."""
    places: dict[bytes, list[int]] = {}
    for at, line in enumerate(text.lower().split(b"\n")):  # bytes: only A-Z and ASCII white space
        line = line.strip()
        if len(line) >= least_length and len(line.translate(None, CONTINUATION)) >= least_length:
            places.setdefault(line, []).append(at)
    return places


def long_lines(docs: DataFrame, id_column: str, text_column: str, least_length: int) -> DataFrame:
    """One row per document and long line.  ``version`` tells texts under one id apart."""
    def of_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, docs_, versions, places = [], [], [], []
        for batch in batches:
            for doc, version, text in zip(*(column.to_pylist() for column in batch.columns)):
                for line, at in line_keys(text, least_length).items():
                    hashes.append(xxhash.xxh3_128_digest(line))
                    docs_.append(doc)
                    versions.append(version)
                    places.append(at)
                if len(hashes) >= BATCH_LINES:
                    yield _lines(hashes, docs_, versions, places)
                    hashes, docs_, versions, places = [], [], [], []
        if hashes:
            yield _lines(hashes, docs_, versions, places)

    return docs.where(F.col(id_column).isNotNull() & F.col(text_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("doc"), F.xxhash64(text_column).alias("version"),
        F.col(text_column).cast("binary").alias("text")).mapInArrow(of_task, LINES)


def _lines(hashes: list[bytes], docs: list[int], versions: list[int], places: list[list[int]]) -> pa.RecordBatch:
    halves = np.frombuffer(b"".join(hashes), dtype=np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays(
        [pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(docs, pa.int64()), pa.array(versions, pa.int64()),
         pa.array(places, pa.list_(pa.int32()))], ["high", "low", "doc", "version", "places"])


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Whether a row differs from the one before it."""
    starts = np.ones(len(columns[0]), dtype=bool)
    starts[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return starts


class LineStream:
    """Settles the rows of one task, which come by hash and falling document.

    Rows of a batch's last hash wait for the next batch: those not settled yet, of
    fewer than ``least_documents`` documents, and one row for each of the first
    documents that already lost the line (``told``), so that they still count.
    """

    def __init__(self, least_documents: int) -> None:
        self.least = least_documents
        self.waiting: pa.Table | None = None
        self.first_hash: tuple[int, int] | None = None

    def settle(self, rows: pa.Table, last: bool = False) -> pa.Table:
        """Rows that lose their line, and with their hash those that this task leaves open."""
        rows = rows.append_column("told", pa.array(np.zeros(len(rows), dtype=bool)))
        if self.waiting is not None:
            rows = pa.concat_tables([self.waiting, rows])
        high, low, doc, told = (rows.column(c).to_numpy() for c in ("high", "low", "doc", "told"))
        self.first_hash = self.first_hash or (high[0], low[0])
        new_hash, new_doc = _starts(high, low), _starts(high, low, doc)
        group = np.cumsum(new_hash) - 1
        rank = np.cumsum(new_doc)
        rank = rank - rank[new_hash][group]  # 0: the document that keeps the line
        enough = np.maximum.reduceat(rank, np.flatnonzero(new_hash))[group] >= self.least - 1
        lost = enough & (rank > 0)
        final = group == group[-1]
        waits = final & (not last)
        at_an_end = ((high == self.first_hash[0]) & (low == self.first_hash[1])) | final
        left_open = at_an_end & ~lost & ~waits

        stay = waits & (~lost | (new_doc & (rank < self.least)))
        self.waiting = rows.filter(pa.array(stay)).drop(["told"]).append_column("told", pa.array(lost[stay]))
        out = (lost & ~told) | left_open
        settled = ~left_open[out]
        found = rows.filter(pa.array(out))
        return pa.table({
            "doc": found["doc"], "version": found["version"], "places": found["places"],
            "high": pa.array(high[out], mask=settled), "low": pa.array(low[out], mask=settled),
            "enough": pa.array(enough[out]),
        })


def lost_lines(lines: DataFrame, least_documents: int) -> DataFrame:
    """(doc, version, places) of the lines that documents lose."""
    def of_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = LineStream(least_documents)
        for batch in batches:
            if batch.num_rows:
                yield from stream.settle(pa.Table.from_batches([batch])).to_batches()
        if stream.waiting is not None:
            yield from stream.settle(stream.waiting.drop(["told"]).slice(0, 0), last=True).to_batches()

    order = ["high", "low", F.desc("doc")]
    verdicts = stored(
        lines.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(of_task, VERDICTS), "line-dedup")
    left_open = verdicts.where("high is not null")
    # At most ``least_documents`` documents for each end of a task.
    over_all = left_open.groupBy("high", "low").agg(
        F.max("doc").alias("keeper"), (F.max("enough") | (F.countDistinct("doc") >= least_documents)).alias("shared"))
    settled = left_open.join(over_all, ["high", "low"]).where("shared and doc < keeper")
    return verdicts.where("high is null").select("doc", "version", "places").unionByName(
        settled.select("doc", "version", "places"))


@F.pandas_udf(BinaryType())
def keep_bitmap(lost: pd.Series) -> pd.Series:
    """A compressed bit per line, in whole bytes up to the last lost one: 1 where the line stays."""
    def one(places: np.ndarray) -> bytes:
        bits = np.ones(places.max() // 8 * 8 + 8, dtype=np.uint8)
        bits[places] = 0
        return zlib.compress(np.packbits(bits).tobytes())

    return lost.map(one)


def line_bitmaps(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 least_length: int = 20, least_documents: int = 3) -> DataFrame:
    """(doc, version, n_dropped, keep) of every document that loses a line; others keep them all.

    A line of at least ``least_length`` characters that at least ``least_documents``
    documents hold stays in the one with the largest id.  Lines are equal if they
    are after stripping white space and lower-casing A-Z.  ``version`` is a hash of
    the text: rows that repeat an id count as one document, and each keeps a bitmap
    for its own text.  Rows without an id or text take no part.
    """
    if least_documents < 2:
        raise ValueError("least_documents must be at least 2")
    lost = lost_lines(long_lines(docs, id_column, text_column, least_length), least_documents)
    places = F.array_distinct(F.flatten(F.collect_list("places")))  # a document's own lines, never more
    return lost.groupBy("doc", "version").agg(places.alias("lost")).select(
        "doc", "version", F.size("lost").cast("long").alias("n_dropped"), keep_bitmap("lost").alias("keep"))


@F.pandas_udf(StringType())
def kept_text(text: pd.Series, keep: pd.Series) -> pd.Series:
    """The lines that a bitmap keeps; null where there is no bitmap."""
    def one(text: str | None, keep: bytes | None) -> str | None:
        if keep is None:
            return None
        bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), dtype=np.uint8)).astype(bool).tolist()
        lines = text.split("\n")
        return "\n".join([*compress(lines, bits), *lines[len(bits):]])

    return pd.Series(map(one, text, keep), dtype=object)


def drop_shared_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      least_length: int = 20, least_documents: int = 3) -> DataFrame:
    """Every document without the lines it loses: id, ``n_lines`` (before), ``n_dropped`` and ``text``.

    A null text is an empty one, which has one empty line.  A document may lose all
    its lines and then has an empty text.  Other columns are not read.
    """
    bitmaps = line_bitmaps(docs, id_column, text_column, least_length, least_documents)
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    joined = texts.join(
        bitmaps, (F.col("id") == F.col("doc")) & (F.xxhash64("text") == F.col("version")), "left")
    # Only texts that lose a line go through Python.
    shorter = kept_text(F.when(F.col("keep").isNotNull(), F.col("text")), "keep")
    return joined.select(
        F.col("id").alias(id_column), F.size(F.split("text", "\n", -1)).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.coalesce(shorter, "text").alias(text_column))
