"""The corpus operators over a folder of tables, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregauge.llm.alignment import aligned_documents
from faregauge.llm.clustering import clustered
from faregauge.llm.exact_dedup import exact_copies
from faregauge.llm.licenses import license_report
from faregauge.llm.line_runs import without_common_lines
from faregauge.llm.lines import repeated_lines
from faregauge.llm.mixing import mix_report
from faregauge.llm.near_duplicates import similar_documents
from faregauge.llm.packing import packed
from faregauge.llm.quality import quality_report
from faregauge.llm.sharding import shard_documents
from faregauge.llm.stages import read_documents, read_table
from faregauge.llm.substrings import without_repeated_strings
from faregauge.llm.training_order import training_order


def training_order_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in the token shards written in training order."""
    return training_order(read_documents(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and the verdict of adaptive quality rules for every document."""
    return quality_report(read_documents(spark, folder))


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return similar_documents(read_documents(spark, folder), width=4, similarity=(85, 100))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each text stays."""
    return exact_copies(read_documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents' tokens in sequences of 2048."""
    return packed(read_documents(spark, folder))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A uniform shuffle of all documents into 24 even shards."""
    return shard_documents(read_documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that an earlier document already holds, with their places."""
    return repeated_lines(read_documents(spark, folder))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_report(read_documents(spark, folder))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    return mix_report(read_documents(spark, folder))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings that earlier ones hold."""
    cut = without_repeated_strings(read_documents(spark, folder))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def common_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without lines that three or more documents hold."""
    rest = without_common_lines(read_documents(spark, folder).select("doc_id", "text"))
    return rest.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Exact k-means clusters of all embeddings."""
    return clustered(read_table(spark, folder, "embeddings"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary overlap in all documents."""
    return aligned_documents(read_documents(spark, folder))
