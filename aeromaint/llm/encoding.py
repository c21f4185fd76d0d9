"""Token ids of whole texts, exactly as a tokenizer file's library gives them.

Byte-level tokenizers cut a text into words before they merge bytes, and no
word reaches across a space that has a non-space character beside it.  Such
spaces are stable boundaries: the ids of a text are the ids of the stretches
between them, one after the other.  Natural text repeats its words, so the
ids of short stretches are remembered and only new ones are encoded, which
takes a fraction of the time of encoding every text anew.  Tokenizers whose
file promises no such boundaries encode every text whole.
"""

from __future__ import annotations

import functools
import gc
import json
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A space is a stable boundary unless it stands between white space, or
# between white space and the end of the text.
_BOUNDARY = re.compile(r" (?=\S)|(?<=\S) ")
# Written from the space on, which the search then jumps to.
_INNER_SPACE = re.compile(r" (?=\s|\Z)(?<=\s )")
_LONGEST_REMEMBERED = 64
# Latin letters, then ASCII punctuation other than the apostrophe.
_LETTERS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ɏ]+)([!-&(-/:-@\[-`{-~]*)")
# A line break between two characters that are not white space is a word of its own.
_LINE_BREAK = re.compile(r"(\S+)\n(\S+)")
# Byte-level vocabularies write bytes as characters: printable ones as they
# are in Latin-1, the others as the characters from U+0100 on.
_UNPRINTABLE = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_BYTE_CHARACTERS = {b: chr(256 + n) for n, b in enumerate(_UNPRINTABLE)}
_TO_BYTE_CHARACTERS = str.maketrans({chr(b): x for b, x in _BYTE_CHARACTERS.items()})
_PACK = [struct.Struct(f"<{n}I").pack for n in range(16)]


class _Words(dict):
    """Ids of the stretches after a space, found when first asked for."""

    def __init__(self, encode: Callable[[str, str], bytes]) -> None:
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(word, " ")
        if len(word) <= _LONGEST_REMEMBERED:
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts with one ``tokenizers`` file; keep one per process."""

    def __init__(self, definition: bytes, remembered: int = 600_000) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(definition)
        steps = spec.get("pre_tokenizer") or {}
        self.has_boundaries = (
            spec.get("normalizer") is None
            and steps.get("type") == "ByteLevel"
            and steps.get("use_regex", True)
            and not steps.get("add_prefix_space")
        )
        self._special = [token["content"] for token in spec.get("added_tokens") or []]
        self._model = self.tokenizer.model
        self._marks = functools.lru_cache(maxsize=10_000)(self._merged)
        self._line_break = self.encode_whole(["\n"])[0]
        self._remembered = remembered
        self._words = _Words(self._stretch)

    def encode_whole(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        return [np.array(e.ids, dtype="<u4").tobytes()
                for e in self.tokenizer.encode_batch(list(texts), add_special_tokens=False)]

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """As ``encode_whole``, with the ids of known words taken from memory."""
        if not self.has_boundaries:
            return self.encode_whole(list(texts))
        if len(self._words) > self._remembered:
            self._words.clear()
        # Nothing below makes reference cycles, and looking for them would mean
        # going through all remembered words again and again.
        collecting = gc.isenabled()
        gc.disable()
        try:
            return [self._encode_by_words(text) for text in texts]
        finally:
            if collecting:
                gc.enable()

    def _encode_by_words(self, text: str) -> bytes:
        if any(token in text for token in self._special):
            return self.encode_whole([text])[0]
        cut = _BOUNDARY.split(text) if _INNER_SPACE.search(text) else text.split(" ")
        cut[0] = self._stretch(cut[0], "")
        cut[1:] = map(self._words.__getitem__, cut[1:])
        return b"".join(cut)

    def _stretch(self, stretch: str, before: str) -> bytes:
        """Ids of a stretch with ``before`` put in front of it.

        Letters with punctuation after them are two words to the tokenizer,
        so they go straight to its merge rules, on both sides of a line break
        too; all else is encoded as text.
        """
        if match := _LETTERS.fullmatch(stretch):
            letters, marks = match.groups()
            if not marks:
                return self._merged(letters, before)
            known = self._words.get(letters) if before else None
            return (known or self._merged(letters, before)) + self._marks(marks)
        if match := _LINE_BREAK.fullmatch(stretch):
            last, first = match.groups()
            return self._stretch(last, before) + self._line_break + self._stretch(first, "")
        return self.encode_whole([before + stretch])[0]

    def _merged(self, word: str, before: str = "") -> bytes:
        """Ids of one word, which the tokenizer would not cut further, with ``before`` in front."""
        written = word if word.isascii() else word.encode().decode("latin-1").translate(_TO_BYTE_CHARACTERS)
        if before:
            written = _BYTE_CHARACTERS[32] + written
        ids = [token.id for token in self._model.tokenize(written)]
        return _PACK[len(ids)](*ids) if len(ids) < len(_PACK) else struct.pack(f"<{len(ids)}I", *ids)


@functools.lru_cache(maxsize=2)
def text_encoder(definition: bytes) -> TextEncoder:
    """The process's encoder for a tokenizer definition."""
    return TextEncoder(definition)


def read_definition(path: str) -> bytes:
    """The tokenizer file's content, to be sent to the executors as a broadcast."""
    with open(path, "rb") as file:
        return file.read()


def slices_of(batch: pa.RecordBatch, column: str, characters: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cuts a batch so that a slice's texts stay near ``characters`` bytes."""
    texts = batch.column(column)
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // characters
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
    for begin, end in zip(cuts, cuts[1:]):
        if end > begin:
            yield batch.slice(begin, end - begin)


def encoded(batches: Iterable[pa.RecordBatch], definition: bytes, end_id: int,
            column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with the ids of each text, ``end_id`` last; null is empty."""
    encoder = text_encoder(definition)
    end = struct.pack("<I", end_id)
    for batch in batches:
        for some in slices_of(batch, column):
            texts = [x or "" for x in some.column(column).to_pylist()]
            yield some, [ids + end for ids in encoder.encode(texts)]
