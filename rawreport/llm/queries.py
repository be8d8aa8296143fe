"""The corpus operators applied to whole tables of a data folder.

Each function takes ``(spark, data_dir)`` and returns a row per document, piece or record,
with digests in place of long texts and token lists where those can be checked by them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawreport.llm.best_fit import pack_whole
from rawreport.llm.filter_audit import audit_filters
from rawreport.llm.fingerprints import fingerprints
from rawreport.llm.language_model import backoff_scores
from rawreport.llm.line_dedup import dedup_lines
from rawreport.llm.mixing import mix_sources
from rawreport.llm.near_duplicates import near_duplicates
from rawreport.llm.packing import pack
from rawreport.llm.quality import judge_quality
from rawreport.llm.resampling import resample
from rawreport.llm.shards import shard
from rawreport.llm.toxicity import SAMPLE, fit_toxicity
from rawreport.llm.warc import derivatives
from rawreport.sources import read_table

#: A text is called toxic from this probability on.
TOXIC_FROM = 0.3


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how alike each is to an edited copy and to the next one."""
    return fingerprints(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from labels outside a held-out quarter."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    learned = labels.where(~held_out & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    chosen = learned.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    model = fit_toxicity(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    return model.score(docs).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without lines that repeat, exactly or nearly, and how many each lost."""
    return dedup_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How predictable each document is from the word pairs of all others."""
    return backoff_scores(read_table(spark, data_dir, "documents"))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of documents labelled as good."""
    return read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return judge_quality(docs, trusted_documents(spark, data_dir)).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources by weight."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt into 24 shards of nearly equal bytes."""
    return shard(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def archive_derivatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata and plain-text records of all captured pages."""
    pages = read_table(spark, data_dir, "pages")
    return derivatives(
        pages.select(F.col("page_id").alias("key"), F.col("url").alias("target_uri"), F.col("html").alias("payload"))
    ).withColumnRenamed("key", "page_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return pack(read_table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of nearly equal documents that each document belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their likeness to the benchmark texts, and the twentieth drawn by it."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank", "n_words")


def whole_document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in sequences of 4096 tokens that cut no shorter document."""
    return pack_whole(read_table(spark, data_dir, "documents")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove from each source in each of their orders."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
