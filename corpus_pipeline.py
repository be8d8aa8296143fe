"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is stored and read
again as the next stage's ``docs``. All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawreport.llm.line_dedup import dedup_lines
from rawreport.llm.mixing import mix_sources
from rawreport.llm.near_duplicates import near_duplicates
from rawreport.llm.packing import pack
from rawreport.llm.quality import judge_quality
from rawreport.llm.queries import trusted_documents
from rawreport.operators.staging import stage
from rawreport.sources import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judge_quality(docs, trusted_documents(spark, data_dir)).where("kept").select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one has; some may end up empty."""
    return dedup_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of nearly equal documents the first one; empty ones are no group.

    Rows are told apart by their place in the stored table, as ids can be NULL or repeat.
    """
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    copies = near_duplicates(rows, doc_id="_row").where("component_id <> doc_id").select(F.col("doc_id").alias("_row"))
    return rows.join(copies, "_row", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    mixed = mix_sources(docs).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokens of all documents in sequences of 2048, a row per piece of a document."""
    return pack(docs)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("mix sources", mix_to_weights),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each stored before the next begins."""
    docs = read_table(spark, data_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
