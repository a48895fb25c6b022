"""From raw documents to training batches, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which
is written as Parquet and read back as the next stage's ``docs``. All but the
last return documents with all their columns.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viaflux.llm import decontam, linejoin, linequality, packing, simhash, tokens
from viaflux.llm.queries import default_tokenizer
from viaflux.plans.tables import table_path
from viaflux.workspace import stored


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the documents in the single column of ``ids``; rows with a null doc_id stay."""
    gone = ids.toDF("__gone").distinct()
    return docs.join(gone, F.col("doc_id") == F.col("__gone"), "left_anti")


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the line-first quality rules."""
    return linequality.keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that repeat or resemble earlier ones."""
    return linejoin.drop_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates."""
    found = simhash.near_duplicates(docs, shingle_words=4, max_bits=4)
    return _without(docs, found.where("doc_id <> component_id").select("doc_id"))


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return _without(docs, decontam.contaminated_passages(docs, benchmark).select("doc_id"))


def length_packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Batches of sequences of similar length."""
    return packing.pack(tokens.token_counts(docs, default_tokenizer()))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", length_packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``data_dir``; returns the batches."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
