"""Deal documents into shards of equal bytes, tokens and rows: vector bin packing.

Equal texts form a group and stay together. What is packed are lots: every large group is a
lot, small groups share lots by hash. There are a few hundred lots a shard however many
documents there are, so the packing itself is small. Each lot goes where the dot product
of its sizes with the shard's remaining capacity is highest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rawreport.llm.mixing import WORDS
from rawreport.operators.staging import stage

SHARDS = 24
#: Lots a shard that small groups share. A group of more than half a lot's rows or bytes is a lot of its own.
LOTS = 256


def pack_lots(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each lot, given a row of sizes per lot.

    Lots are placed from the largest to the smallest. A lot goes to the shard where the dot
    product of its sizes, as shares of all, with what the shard has left is highest, among
    the shards that have room for it in every measure; if none has, among all.
    """
    shares = sizes / np.maximum(sizes.sum(0), 1)
    left = np.full((shards, sizes.shape[1]), 1 / shards)
    placed = np.zeros(len(sizes), np.int64)
    for lot in np.argsort(-shares.max(1), kind="stable"):
        fit = left @ shares[lot]
        room = (left >= shares[lot]).all(1)
        placed[lot] = np.argmax(np.where(room, fit, -np.inf) if room.any() else (left - shares[lot]).min(1))
        left[placed[lot]] -= shares[lot]
    return placed


def shard(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shards: int = SHARDS, lots: int = LOTS) -> DataFrame:
    """``[doc_id, size, text_crc32, shard, slot]``, a row per document.

    ``size`` is the UTF-8 bytes of the text plus 8; a NULL text has none and groups with no
    empty text. Shards come out nearly equal in bytes, words and rows. A group of equal
    texts is only divided when it is too large for one shard, and then by id into parts of
    about a lot. ``slot`` numbers each shard's documents from 0 without gaps, in a fixed
    order. An empty table gives no rows.

    Lots are bounded by ``shards * lots`` and the large groups, which are fewer still, and
    only their sums reach the driver. Slots are numbered lot by lot, so no task sorts a
    whole shard.
    """
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long").alias("words"),
        F.crc32(F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(F.md5(F.col(text).cast("binary"))).alias("group"))
    rows = stage(rows, "documents")
    total = rows.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("size"), F.lit(0)).alias("size")).first()
    share = 2 * shards * lots
    # At most 4 * shards * lots groups can be this large.
    groups = rows.groupBy("group").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes"))
    large = groups.where((F.col("rows") * share > total["rows"]) & (F.col("rows") > 1) | (F.col("bytes") * share > total["size"]))
    parts = F.ceil(F.greatest(F.col("rows") * shards / total["rows"], F.col("bytes") * shards / total["size"]))
    large = large.select("group", F.when(parts > 1, parts * lots).otherwise(F.lit(1)).cast("int").alias("parts"))
    pooled = F.pmod(F.xxhash64("group", F.lit(1)), F.lit(shards * lots))
    lot = F.when(F.col("parts").isNull(), F.struct(pooled.alias("lot"), F.lit(-1).alias("part"))).otherwise(
        F.struct(F.col("group").alias("lot"), F.pmod(F.xxhash64("doc_id"), "parts").cast("int").alias("part")))
    rows = rows.join(F.broadcast(large), "group", "left").withColumn("lot", lot).drop("parts", "group", "part")
    rows = rows.select("doc_id", "size", "words", "text_crc32", "lot.lot", "lot.part")
    sums = (
        rows.groupBy("lot", "part").agg(F.sum("size").alias("size"), F.sum("words").alias("words"), F.count(F.lit(1)).alias("rows"))
        .toPandas().sort_values(["lot", "part"], ignore_index=True)
    )
    sums["shard"] = pack_lots(sums[["size", "words", "rows"]].to_numpy(float), shards)
    sums["first"] = sums.groupby("shard")["rows"].cumsum() - sums["rows"]
    places = docs.sparkSession.createDataFrame(
        list(sums[["lot", "part", "shard", "first"]].itertuples(index=False, name=None)),
        "lot long, part int, shard int, first long")
    order = Window.partitionBy("lot", "part").orderBy("doc_id", "text_crc32", "size")
    return rows.withColumn("at", F.row_number().over(order)).join(F.broadcast(places), ["lot", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("at") - 1).alias("slot"))
