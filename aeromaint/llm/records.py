"""Token ids in length-delimited binary files with a separate offset index.

A record is one document:

    length of the payload    8 bytes, unsigned, little-endian like all numbers
    masked CRC-32 of these   4 bytes
    payload                  document id (8 bytes, signed), then its token ids
    masked CRC-32 of it      4 bytes

Ids take 2 bytes where all of a document's fit and 4 otherwise; the index
says which.  A checksum is masked (rotated right by 15 bits, plus a constant)
so that data holding checksums can itself be checked.  Files hold documents
in ascending order of id, and so do the files among themselves.

The index is a Parquet table with a row for each record: file, byte offset
and sizes.  A reader can thus open any record on its own, in shuffled order.
Spark commits the index, so files that a lost task left behind are in no
index and are never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeromaint.llm.encoding import encoded, read_definition
from aeromaint.sources.workspace import file_system

MASK_DELTA = 0xA282EAD8
INDEX = "index"
INDEX_SCHEMA = ("doc_id long, file string, file_number int, number long, offset long, size long, "
                "id_bytes int, n_tokens long, start_in_file long")
_LENGTH, _CHECKSUM, _DOCUMENT = struct.Struct("<Q"), struct.Struct("<I"), struct.Struct("<q")


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = _LENGTH.pack(len(payload))
    return b"".join([length, _CHECKSUM.pack(masked_checksum(length)), payload,
                     _CHECKSUM.pack(masked_checksum(payload))])


def unframe(record: bytes) -> bytes:
    """The payload of one whole record; raises ValueError if anything is damaged."""
    if len(record) < 16:
        raise ValueError("record is cut short")
    length, payload = record[:8], record[12:-4]
    if (_CHECKSUM.unpack_from(record, 8)[0] != masked_checksum(length)
            or _LENGTH.unpack(length)[0] != len(payload)):
        raise ValueError("damaged record length")
    if _CHECKSUM.unpack(record[-4:])[0] != masked_checksum(payload):
        raise ValueError("damaged record payload")
    return payload


def document_record(doc: int, ids: bytes) -> tuple[bytes, int]:
    """The framed record of a document's 4-byte ids, and the bytes an id takes in it."""
    values = np.frombuffer(ids, "<u4")
    if len(values) and values.max() >= 1 << 16:
        return frame(_DOCUMENT.pack(doc) + ids), 4
    return frame(_DOCUMENT.pack(doc) + values.astype("<u2").tobytes()), 2


def document_ids(record: bytes, id_bytes: int) -> tuple[int, np.ndarray]:
    """The document id and token ids that a record holds."""
    payload = unframe(record)
    return _DOCUMENT.unpack_from(payload)[0], np.frombuffer(payload, f"<u{id_bytes}", offset=8)


def write_records(docs: DataFrame, folder: str, tokenizer_path: str, id_column: str = "doc_id",
                  text_column: str = "text", end_id: int = 2) -> None:
    """Encode ``docs`` and write them under ``folder``, which executors share.

    A document is the ids of its text and then ``end_id``; a null text has
    ``end_id`` alone.  Ids are integers; rows without one come first, as records
    with id 0 that the index lists with a null id.
    Repeated rows give repeated records.  An empty table gives an empty index.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))
    ordered = docs.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(text_column).alias("text"),
    ).repartitionByRange("id").sortWithinPartitions("id")
    ordered = ordered.select("id", "text", F.spark_partition_id().alias("file_number"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        place, tokens, number = 0, 0, 0
        for batch, all_ids in encoded(batches, definition.value, end_id):
            if out is None:
                store, root = file_system(folder)
                file_number = batch.column("file_number")[0].as_py()
                name = f"part-{file_number:05d}-{uuid.uuid4().hex}.records"
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(f"{root}/{name}")
            rows = []
            for doc, ids in zip(batch.column("id").to_pylist(), all_ids):
                record, id_bytes = document_record(doc or 0, ids)
                count = len(ids) // 4
                out.write(record)
                rows.append((doc, name, file_number, number, place, len(record), id_bytes, count, tokens))
                place, tokens, number = place + len(record), tokens + count, number + 1
            columns = list(zip(*rows))
            types = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(),
                     pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=[x.split()[0] for x in INDEX_SCHEMA.split(", ")])
        if out is not None:
            out.close()

    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/{INDEX}")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in the files: doc_id, start, n_tokens, ids (binary, 4 bytes each).

    ``start`` counts the ids of all documents before it.  Each record is
    checked against its checksums and its row in the index.
    """
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/{INDEX}")
    # One row per file: as many as there were write tasks.
    files = index.groupBy("file_number").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("file_number").rowsBetween(Window.unboundedPreceding, -1)
    before = files.select("file_number", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    located = index.join(F.broadcast(before), "file_number").select(
        "doc_id", "file", "offset", "size", "id_bytes", "n_tokens",
        (F.col("before") + F.col("start_in_file")).alias("start"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(folder)
        name, source = None, None
        for batch in batches:
            for begin in range(0, len(batch), 500):
                some = batch.slice(begin, 500)
                rows = some.to_pydict()
                all_ids = []
                for file, offset, size, id_bytes, count, doc in zip(
                        *(rows[c] for c in ("file", "offset", "size", "id_bytes", "n_tokens", "doc_id"))):
                    if file != name:
                        name, source = file, store.open_input_file(f"{root}/{file}")
                    held, ids = document_ids(source.read_at(size, offset), id_bytes)
                    if len(ids) != count or held != (doc or 0):
                        raise ValueError(f"{file} at {offset}: the index names another record")
                    all_ids.append(ids.astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id"), some.column("start"), some.column("n_tokens"),
                     pa.array(all_ids, pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])

    return located.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
