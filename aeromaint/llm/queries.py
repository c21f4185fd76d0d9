"""The corpus operations applied to the tables stored in one folder.

Tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic) for some of them, ``embeddings`` (vec_id,
embedding).  Tokenizer files lie in the folder ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromaint.llm import (line_dedup, mixing, neighbours, packing, private_data, quality_ranking, quality_rules,
                           records, simhash, token_counts, toxicity, whitening)
from aeromaint.llm.tables import read, stored
from aeromaint.sources import workspace

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def fold(folds: int, id_column: str = "doc_id") -> Column:
    """The part of the data a document belongs to, by a checksum of its id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and group of near copies."""
    return simhash.near_duplicates(read(spark, folder, "documents"), shingle_words=3, max_distance=2)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours found for every hundredth vector, among all others."""
    return neighbours.nearest_neighbours(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in sequences of 1024 tokens."""
    return packing.pack_documents(read(spark, folder, "documents"), tokenizer_path())


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in training order, no source repeated more than twice."""
    mixed = mixing.mix_sources(read(spark, folder, "documents"))
    return mixed.select("row.doc_id", "row.source", "n_tokens", "pass", "block")


def private_data_found(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    return private_data.private_data_report(read(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 512 tokens."""
    return token_counts.token_counts(read(spark, folder, "documents"), tokenizer_path(), limit=512)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; a quarter of the labels is held out."""
    docs, held_out = read(spark, folder, "documents"), fold(4) == 2
    ranking = quality_ranking.train_ranking(docs, read(spark, folder, "labels"), usable=~held_out)
    return quality_ranking.score_quality(docs, ranking).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document with the sentences at fault; a third of the labels is held out."""
    docs, held_out = read(spark, folder, "documents"), fold(3) == 1
    model = toxicity.train_toxicity(docs, read(spark, folder, "labels"), usable=~held_out)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "offending")


def documents_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether fixed and learned quality rules keep it."""
    statistics = stored(quality_rules.text_statistics(read(spark, folder, "documents")), "statistics")
    return quality_rules.judged_by_rules(statistics, read(spark, folder, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "rule")


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents' token ids to record files and describes what the files hold."""
    target = workspace.new_folder(spark, "records")
    records.write_records(read(spark, folder, "documents"), target, tokenizer_path())
    return records.read_records(spark, target).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the 32 components of largest variance, uncorrelated and of unit variance."""
    return whitening.whitened_components(read(spark, folder, "embeddings"), most=32)


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, how many of them it loses to other documents, and a digest of the rest."""
    kept = line_dedup.drop_shared_lines(read(spark, folder, "documents"), least_length=20, least_documents=3)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
