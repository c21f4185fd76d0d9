"""Labelled documents for fitting small models: all labels, or a bounded sample of texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def single_labels(labels: DataFrame, label_column: str, usable: Column | None = None,
                  id_column: str = "doc_id") -> DataFrame:
    """(id, label), once per id.

    Labels that are null or whose id has more than one label take no part, nor
    do those for which the condition ``usable`` does not hold.
    """
    picked = labels.where(usable) if usable is not None else labels
    return (
        picked.where(F.col(id_column).isNotNull())
        .groupBy(id_column)
        .agg(F.min(label_column).alias("label"), F.max(label_column).alias("_largest"))
        .where("label = _largest")
        .select(id_column, "label")
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, label_column: str, most: int,
                    usable: Column | None = None, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """(id, text, label) of up to ``most`` labels of ``single_labels``, picked by a hash of their id."""
    picked = (
        single_labels(labels, label_column, usable, id_column)
        .orderBy(F.xxhash64(id_column, F.lit(11)), id_column)
        .limit(most)
    )
    # At most ``most`` short rows, so they can go to every executor.
    return docs.select(F.col(id_column), F.col(text_column).alias("text")).join(F.broadcast(picked), id_column)
