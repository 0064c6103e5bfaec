"""The corpus pipeline: from raw documents to encoded training text.

Each stage reads what the stage before it kept, as a written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plugcast.llm.exact_dedup import drop_copies
from plugcast.llm.mixing import in_mixed_order
from plugcast.llm.near_copies import drop_near_copies
from plugcast.llm.pieces import encoded_mixture
from plugcast.llm.tables import read_table, stored
from plugcast.llm.toxicity import drop_toxic

#: (name, function of (spark, docs, tables folder)), in order.
STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_copies", drop_copies),
    ("drop_near_copies", drop_near_copies),
    ("mix_sources", in_mixed_order),
    ("encode_pieces", encoded_mixture),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a tables folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
