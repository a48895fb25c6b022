"""The corpus operators applied to a folder of tables.

Each function takes ``(spark, data_dir)``, reads whole tables and returns one
row per document or page, or per finding. The tokenizer file is taken from the
folder that the environment variable TOKENIZER_DIR names.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viaflux.llm import (
    decontam,
    huffman,
    linejoin,
    linequality,
    neighbours,
    packing,
    search,
    sharding,
    simhash,
    tokens,
    toxicity,
    urlrules,
)
from viaflux.llm.urlrules import UrlRule
from viaflux.plans.tables import table_path
from viaflux.workspace import fresh_folder

SHARDS = 24
END_ID = 2
URL_RULES = [
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def default_tokenizer() -> str:
    """The content of the byte-level BPE file in TOKENIZER_DIR."""
    return tokens.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest doc_id among its near duplicates."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as Huffman-coded token ids and read back each one's place, length and checksum."""
    path = fresh_folder(spark, "token-id-files")
    huffman.write_ids(_table(spark, data_dir, "documents"), path, default_tokenizer(), END_ID)
    return huffman.read_ids(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document; shards are near equal in bytes, each text with 8 bytes of overhead."""
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 8
    packed = sharding.pack_groups(_table(spark, data_dir, "documents"), SHARDS, size)
    return packed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )


def length_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's sequences in batches of similar length with the least padding."""
    return packing.pack(tokens.token_counts(_table(spark, data_dir, "documents"), default_tokenizer()))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and the listed rule that says so."""
    return urlrules.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text statistics and whether the line-first quality rules keep it."""
    return linequality.judge_documents(_table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that repeat or resemble earlier ones, and how many those were."""
    return linejoin.drop_repeated_lines(_table(spark, data_dir, "documents"), count="n_removed_lines")


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, chosen by checksum, whose labels are never learned from."""
    return F.pmod(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")), F.lit(5)) == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity between 0 and 1, from labels of documents that are not held out."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    weights = toxicity.train(docs, labels.select("doc_id", F.col("toxic").alias("label")))
    return toxicity.score(docs, weights).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain, word for word or with a few words substituted."""
    return decontam.contaminated_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that rank highest for the words of each benchmark item."""
    return search.ranked_search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k=50)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every row whose id is divisible by 50, among all others."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors.where("vec_id % 50 = 0"), vectors, k=5)
