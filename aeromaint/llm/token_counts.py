"""Counting the tokens of whole texts, very long ones included.

Ordinary texts are encoded as they are.  A huge text is encoded in chunks
that overlap, so that memory follows the chunk and not the text.  Chunks are
spliced where both put a token boundary at a space between two non-space
characters: there the tokenizer starts anew whatever stands before it, so the
encodings agree from that point on.  When an overlap has no such point, it is
widened until it has one or reaches back to the previous splice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeromaint.llm.encoding import TextEncoder, read_definition, slices_of, text_encoder


def count_in_chunks(encoder: TextEncoder, text: str, chunk: int = 1 << 15, overlap: int = 256) -> int:
    """Tokens of ``text`` from overlapping chunks of about ``chunk`` characters."""

    def token_starts(begin: int, end: int) -> np.ndarray:
        found = encoder.tokenizer.encode(text[begin:end], add_special_tokens=False)
        return np.array([start for start, _ in found.offsets], dtype=np.int64) + begin

    def stable(at: int) -> bool:
        return text[at] == " " and not text[at - 1].isspace() and not text[at + 1].isspace()

    total, spliced, end = 0, 0, min(chunk, len(text))
    starts = token_starts(0, end)
    while end < len(text):
        width, size = overlap, chunk
        while True:
            begin = max(spliced, end - width)
            next_end = min(begin + width + size, len(text))
            following = token_starts(begin, next_end)
            if begin == spliced:  # nothing left to align: this chunk replaces the one before
                splice = spliced
                break
            both = np.intersect1d(starts, following)
            common = [at for at in both[(both > begin) & (both < end - 1)].tolist() if stable(at)]
            if common:
                splice = common[len(common) // 2]
                break
            width, size = 4 * width, 2 * size
        total += int(((starts >= spliced) & (starts < splice)).sum())
        chunk = chunk if splice > spliced else 2 * chunk
        starts, spliced, end = following, splice, next_end
    return total + int((starts >= spliced).sum())


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 512, id_column: str = "doc_id",
                 text_column: str = "text", long_text: int = 1 << 16) -> DataFrame:
    """Per row of ``docs``: id, n_bytes (UTF-8), n_tokens and over_limit (n_tokens > ``limit``).

    ``tokenizer_path`` is a ``tokenizers`` file (.json) or a sentencepiece one
    (.model).  No begin, end or other special token is added, and nothing is
    cut off.  Texts of more than ``long_text`` characters are counted in
    chunks where the tokenizer has stable boundaries.  A null text counts as
    empty.  Rows repeat as they do in ``docs``; other columns are not read.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))
    pieces = tokenizer_path.endswith(".model")
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = T.StructType([
        T.StructField(id_column, source.schema["id"].dataType), T.StructField("n_bytes", T.LongType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("over_limit", T.BooleanType())])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if pieces:
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_proto=definition.value)
        for batch in batches:
            for some in slices_of(batch, "text"):
                texts = [x or "" for x in some.column("text").to_pylist()]
                if pieces:
                    counts = [len(ids) for ids in model.encode(texts, num_threads=1)]
                else:
                    counts = count_tokens(text_encoder(definition.value), texts, long_text)
                yield pa.RecordBatch.from_arrays(
                    [some.column("id"), pa.array([len(x.encode()) for x in texts], pa.int64()),
                     pa.array(counts, pa.int64()), pa.array([n > limit for n in counts], pa.bool_())],
                    names=schema.names)

    return source.mapInArrow(count, schema)


def count_tokens(encoder: TextEncoder, texts: list[str], long_text: int) -> list[int]:
    huge = [encoder.has_boundaries and len(text) > long_text for text in texts]
    short = iter(encoder.encode([text for text, is_huge in zip(texts, huge) if not is_huge]))
    return [count_in_chunks(encoder, text) if is_huge else len(next(short)) // 4
            for text, is_huge in zip(texts, huge)]
