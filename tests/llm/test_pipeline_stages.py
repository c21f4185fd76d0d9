"""Every stage of the corpus pipeline on a small made-up table with clashing columns."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

EXTRA = ["score", "predicted", "offending", "pass", "block", "n_tokens", "id", "label"]
WORDS = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    random.seed(21)
    rows, labels = [], []
    for i in range(200):
        good = i % 4 > 0
        text = ". ".join(" ".join(random.choices(WORDS, k=8)) for _ in range(12)) if good else " | ".join(random.choices(WORDS, k=60))
        rows.append((i, text, "en", "ab"[i % 10 == 1], len(text)))
        labels.append((i, int(good), 0))
    rows += [(200, rows[1][1], "en", "a", len(rows[1][1])), (201, rows[2][1] + " Mail a.b@mail.example now.", "en", "a", 1)]
    rows += [(202, None, None, None, None), (203, "", "en", "a", 0)]
    folder = str(tmp_path_factory.mktemp("tables"))
    names = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(*r, *[f"{c}{r[0]}" for c in EXTRA]) for r in rows],
                                 names + "".join(f", {c} string" for c in EXTRA))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet"), folder


def unchanged(result, columns):
    assert result.columns == columns
    for row in result.collect():
        assert [row[c] for c in EXTRA] == [f"{c}{row['doc_id']}" for c in EXTRA]


def test_good_documents_stay(spark, tables):
    docs, folder = tables
    kept = corpus_pipeline.keep_good_documents(spark, docs, folder)
    unchanged(kept, docs.columns)
    ids = {r["doc_id"] for r in kept.collect()}
    assert len({i for i in range(200) if i % 4} - ids) <= 2 and len({i for i in range(200) if not i % 4} & ids) <= 2


def test_one_copy_stays(spark, tables):
    docs, folder = tables
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, folder)
    unchanged(kept, docs.columns)
    ids = {r["doc_id"] for r in kept.collect()}
    assert 1 in ids and 200 not in ids and len(ids & {202, 203}) == 1


def test_addresses_are_masked(spark, tables):
    docs, folder = tables
    masked = corpus_pipeline.mask_personal_data(spark, docs, folder)
    unchanged(masked, docs.columns)
    before = {r["doc_id"]: r["text"] for r in docs.collect()}
    changed = {r["doc_id"]: r for r in masked.collect() if r["text"] != before[r["doc_id"]]}
    assert set(changed) == {201} and changed[201]["text"].endswith("Mail [EMAIL] now.")
    assert changed[201]["n_chars"] == len(changed[201]["text"])


def test_small_sources_are_repeated(spark, tables):
    docs, folder = tables
    mixed = corpus_pipeline.mix_to_weights(spark, docs, folder)
    unchanged(mixed, docs.columns)
    times = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert set(times) == set(range(204)) and all(times[i] == (2 if i % 10 == 1 and i < 200 else 1) for i in range(200))


def test_every_document_is_packed(spark, tables):
    docs, folder = tables
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == 204
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0
