"""Folds and bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")),
                  F.lit(folds)).cast("int")


def training_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column,
                    per_class: int) -> DataFrame:
    """Texts with their label: at most ``per_class`` documents of each class.

    Documents are taken in the order of a hash of their id. Rows without a label
    or an id, and ids with two different labels, are not used. ``share`` is the
    share of label 1 among all usable labels.
    """
    known = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & usable)
             .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("most"))
             .where("label = most").drop("most"))
    share = known.agg(F.avg("label").alias("share"))
    taken = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
             for k in (0, 1)]
    return (docs.select("doc_id", "text").where("text is not null")
            .join(taken[0].union(taken[1]), "doc_id").crossJoin(F.broadcast(share)))
