"""Encoding, counting, packing and record files against the tokenizer library."""

import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aeromaint.llm import packing, records, token_counts
from aeromaint.llm.encoding import read_definition, text_encoder
from aeromaint.llm.packing_plan import packing_plan

ODD = ["", None, "x", "  two  spaces \n and lines\n\n ", "<|endoftext|> in  <|endoftext|>text", "été, 漢字 don't 12.5%",
       "a" * 5000, " ".join(["many", "words"] * 4000)]


@pytest.fixture(scope="session")
def encoder(tokenizer_path):
    return text_encoder(read_definition(tokenizer_path))


def test_words_from_memory_equal_whole_texts(encoder):
    pieces = st.sampled_from([" ", "\n", "\t", "word", "Été,", "it's", "12", "<|endoftext|>", "漢", ".", " ", "\x1c"])

    @settings(max_examples=400, deadline=None)
    @given(st.lists(pieces, max_size=12).map("".join))
    def same(text):
        assert encoder.encode([text]) == encoder.encode_whole([text])

    same()


def test_chunked_counts_equal_whole_counts(encoder):
    random.seed(6)
    alphabet = ["word", "other,", " ", " ", "  ", "\n", "<|endoftext|>", "long" * 60, "é"]
    for text in ["".join(random.choices(alphabet, k=900)) for _ in range(12)] + ["x" * 6000, "ab " * 3000]:
        whole = len(encoder.tokenizer.encode(text, add_special_tokens=False).ids)
        assert token_counts.count_in_chunks(encoder, text, chunk=500, overlap=16) == whole


def test_counts_of_odd_texts(spark, documents, tokenizer_path, encoder):
    rows = token_counts.token_counts(documents(ODD), tokenizer_path, limit=3, long_text=3000).collect()
    whole = [len(ids) // 4 for ids in encoder.encode_whole([x or "" for x in ODD])]
    assert [r["n_tokens"] for r in sorted(rows)] == whole
    assert [r["n_bytes"] for r in sorted(rows)] == [len((x or "").encode()) for x in ODD]
    assert [r["over_limit"] for r in sorted(rows)] == [n > 3 for n in whole]


def test_plan_places_each_piece_once_without_overlap():
    random.seed(7)
    for capacity, size in ((16, 500), (64, 40), (64, 5000), (5, 7)):
        counts = {n: random.randrange(1, size) for n in random.sample(range(1, capacity + 1), capacity // 2)}
        held = {}
        ranks = {n: [] for n in counts}
        for run in packing_plan(counts, capacity):
            ranks[run.length] += range(run.first_rank, run.first_rank + run.count)
            for sequence in range(run.first_sequence, run.first_sequence + run.count):
                held.setdefault(sequence, []).append((run.offset, run.length))
        assert {n: sorted(r) for n, r in ranks.items()} == {n: list(range(c)) for n, c in counts.items()}
        for parts in held.values():
            ends = 0
            for offset, length in sorted(parts):
                assert offset == ends
                ends += length
            assert ends <= capacity
        least = sum(n * c for n, c in counts.items()) / capacity
        alone = sum(c for n, c in counts.items() if 2 * n > capacity)  # no two of these fit together
        assert len(held) <= 1.15 * max(least, alone) + 2


def test_packed_sequences_hold_every_document(spark, documents, tokenizer_path, encoder):
    packed = packing.pack_documents(documents(ODD), tokenizer_path, capacity=100, keep_ids=True).persist()
    sequences = {r["sequence_id"]: r for r in packing.packed_sequences(packed).collect()}
    assert all(len(r["ids"]) == 4 * r["length"] <= 400 for r in sequences.values())
    texts = {i: b"" for i in range(len(ODD))}
    for r in sorted(packed.collect(), key=lambda r: (r["doc_id"], r["piece"])):
        begin = 4 * r["offset"]
        ids = bytes(sequences[r["sequence_id"]]["ids"][begin:begin + 4 * r["length"]])
        assert zlib.crc32(ids) == r["ids_crc32"] and 4 * r["start"] == len(texts[r["doc_id"]])
        texts[r["doc_id"]] += ids
    end = np.array([2], "<u4").tobytes()
    assert list(texts.values()) == [ids + end for ids in encoder.encode_whole([x or "" for x in ODD])]
    assert packing.pack_documents(documents(ODD).where("false"), tokenizer_path).count() == 0


def test_records_round_trip(spark, documents, tokenizer_path, encoder, scratch_dir):
    docs = documents(ODD)
    docs = docs.union(docs.where("doc_id = 2")).repartition(3)
    records.write_records(docs, f"{scratch_dir}/records", tokenizer_path)
    rows = sorted(records.read_records(spark, f"{scratch_dir}/records").collect(), key=lambda r: (r["doc_id"], r["start"]))
    end = np.array([2], "<u4").tobytes()
    whole = [ids + end for ids in encoder.encode_whole([x or "" for x in ODD])]
    whole.insert(2, whole[2])
    assert [bytes(r["ids"]) for r in rows] == whole
    starts = np.cumsum([0, *(len(x) // 4 for x in whole)])[:-1]
    assert [r["start"] for r in rows] == starts.tolist()


def test_empty_table_and_damaged_record(spark, documents, tokenizer_path, scratch_dir):
    records.write_records(documents(["a"]).where("false"), f"{scratch_dir}/none", tokenizer_path)
    assert records.read_records(spark, f"{scratch_dir}/none").count() == 0
    record = bytearray(records.frame(b"payload"))
    assert records.unframe(bytes(record)) == b"payload"
    record[14] ^= 1  # damaged on purpose
    with pytest.raises(ValueError):
        records.unframe(bytes(record))
