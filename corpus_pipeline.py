"""Prepare a training corpus: from raw documents to a deduplicated, clean and weighted mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platter.llm.common import table
from platter.llm.decontaminate import drop_contaminated
from platter.llm.mixing import mixed_documents
from platter.llm.near_duplicates import drop_near_copies
from platter.llm.quality import keep_good_documents
from platter.llm.secrets import mask_secrets
from platter.session import stored

#: Each stage takes (spark, docs, folder of the other tables) and returns what the next one reads.
STAGES = [
    ("quality", keep_good_documents),
    ("near_copies", drop_near_copies),
    ("decontaminate", drop_contaminated),
    ("secrets", mask_secrets),
    ("mix", mixed_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each writing its result before the next one starts."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
