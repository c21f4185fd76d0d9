"""Packing tokenised documents into as few fixed-size sequences as possible.

Documents are encoded once.  Only documents longer than a sequence are cut;
their pieces but the first are full.  A histogram of piece lengths, never
larger than the sequence size, is planned on the Spark driver
(``packing_plan``); each piece finds its place from its rank among the pieces
of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeromaint.llm.encoding import encoded, read_definition
from aeromaint.llm.packing_plan import packing_plan
from aeromaint.llm.prefix_sums import running_total, slices_for
from aeromaint.llm.tables import stored


def token_pieces(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
                 text_column: str = "text", end_id: int = 2, capacity: int = 1024,
                 keep_ids: bool = False) -> DataFrame:
    """One row per piece: id, piece, start, length, ids_crc32 and, if asked for, ids.

    A document is the ids of its text and then ``end_id``; a null text has
    ``end_id`` alone.  ``ids`` are little-endian unsigned 32-bit integers.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    fields = [T.StructField(id_column, source.schema["id"].dataType),
              T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
              T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType())]
    if keep_ids:
        fields.append(T.StructField("ids", T.BinaryType()))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, all_ids in encoded(batches, definition.value, end_id):
            rows, pieces, starts, parts = [], [], [], []
            for row, ids in enumerate(all_ids):
                first = (len(ids) // 4 - 1) % capacity + 1
                cuts = [0, *range(4 * first, len(ids), 4 * capacity), len(ids)]
                for piece, (begin, end) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(begin // 4)
                    parts.append(ids[begin:end])
            columns = [batch.column("id").take(pa.array(rows, pa.int64())),
                       pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                       pa.array([len(x) // 4 for x in parts], pa.int64()),
                       pa.array(np.fromiter(map(zlib.crc32, parts), np.int64, len(parts)))]
            if keep_ids:
                columns.append(pa.array(parts, pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in fields])

    return source.mapInArrow(cut, T.StructType(fields))


def pack(pieces: DataFrame, key: list[str], capacity: int = 1024) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces, each with a ``length`` up to ``capacity``.

    ``pieces`` should be a stored table.  ``key`` names the columns that tell
    pieces of a length apart; pieces that are equal in it may swap places.
    """
    counts = {row["length"]: row["n"]
              for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = pieces.sparkSession.createDataFrame(
        packing_plan(counts, capacity),
        "run_length long, first_rank long, count long, first_sequence long, run_offset long",
    )
    ranked = running_total(pieces, ["length"], F.xxhash64(*key), F.lit(1), "rank",
                           slices_for(sum(counts.values())))
    place = (
        (F.col("length") == F.col("run_length"))
        & (F.col("rank") >= F.col("first_rank"))
        & (F.col("rank") < F.col("first_rank") + F.col("count"))
    )
    # The runs are a few thousand rows whatever the number of pieces.
    return ranked.join(F.broadcast(runs), place).select(
        *pieces.columns,
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
        F.col("run_offset").alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
                   text_column: str = "text", end_id: int = 2, capacity: int = 1024,
                   keep_ids: bool = False) -> DataFrame:
    """Every piece of every document with its place in the packed sequences.

    Rows repeat as they do in ``docs``; rows without an id are packed too.  An
    empty table gives an empty result.  Other columns are not read.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, id_column, text_column, end_id, capacity,
                                 keep_ids), "pieces")
    return pack(pieces, [id_column, "piece", "ids_crc32"], capacity)


def packed_sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, length, ids): the packed pieces' ids put together, at most one sequence a row."""
    whole = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return whole.select(
        "sequence_id", "length",
        F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"))
