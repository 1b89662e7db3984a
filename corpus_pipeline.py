"""From raw documents to packed training sequences.

Quality rules, exact and near deduplication, mixing of sources, then packing.  Each stage's result is
stored, so a run can be resumed or inspected after any stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faregauge.llm.exact_dedup import without_exact_copies
from faregauge.llm.mixing import mixed_documents
from faregauge.llm.near_duplicates import without_near_copies
from faregauge.llm.packing import packed
from faregauge.llm.quality import drop_low_quality
from faregauge.llm.stages import read_documents, stored


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return without_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return without_near_copies(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of sources takes them."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    return packed(docs)


STAGES = [("quality rules", quality), ("exact deduplication", exact_dedup), ("near-duplicate removal", near_dedup),
          ("source mixing", mixing), ("sequence packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
