"""Remove lines that repeat, word for word or nearly, across or within documents.

Only built-in Spark functions run here. A changed word spoils at most two pairs of neighbouring
words, so of two lines that need ``k`` changes to become equal, both have one pair in common among
their ``2 * k + 1`` rarest, or one more where one more word allows one more change. Lines meet by
these, are compared word by word, and form groups.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rawreport.llm.graph import components
from rawreport.operators.staging import stage, temporary_tables

MIN_WORDS = 5
PERCENT = 80
#: Slots of the table of word frequencies, and the share of documents it is estimated from.
SLOTS, SAMPLE = 1 << 16, 0.05
#: Slots of the table of frequent word pairs, and the most pairs that it holds.
PAIR_SLOTS, FREQUENT_PAIRS = 1 << 20, 1 << 16
#: Bits of a word pair's hash. Two pairs that get the same cost a comparison, not a wrong result.
KEY_BITS = 40
#: Parts that the lines of a group with a common key are kept in.
SLICES = 64
#: Keys are moved in so many parts, one after the other, so that only one part needs disk space at a time.
PARTS = 4
#: A letter of a script that puts no spaces between words, with its marks. These begin at Thai,
#: and to look at the number first saves time on other letters; so do the plain ranges below.
UNSPACED = r"([\x{E00}-\x{10FFFF}&&\p{L}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]]\p{M}*)"


def split_words(line: Column) -> Column:
    """Runs of letters, marks and digits in lower case; where a script has no spaces, each letter is a word."""
    lower = F.lower(line)
    ascii_only = F.octet_length(lower) == F.length(lower)
    # The short pattern finds the same words in ASCII text, in a third of the time.
    words = F.when(ascii_only, F.split(lower, "[^a-z0-9]+")).otherwise(
        F.split(F.regexp_replace(lower, UNSPACED, " $1 "), r"[^a-z0-9\p{L}\p{M}\p{N}]+"))
    return F.array_remove(words, "")


def similar(a: Column, b: Column, percent: int) -> Column:
    """Whether two lines, a character per word, need few enough word edits to become equal."""
    most = F.floor(F.greatest(F.length(a), F.length(b)) * (100 - percent) / 100).cast("int")
    return F.call_function("levenshtein", a, b, most) >= 0  # -1 beyond the limit, where it stops counting


def odd_words(hashes: str) -> list[Column]:
    """``odd_high, odd_all``: which characters occur an odd number of times in the code of a line.

    Characters 64 apart share a bit of the second; the first has only those from 64 on.
    """
    def bits(of: Callable[[Column], Column]) -> Column:
        return F.aggregate(hashes, F.lit(0).cast("long"), lambda found, h: found.bitwiseXOR(
            F.call_function("shiftleft", of(h), h.bitwiseAND(F.lit(63)).cast("int"))))

    return [bits(lambda h: F.shiftright(h, 6).bitwiseAND(F.lit(1))), bits(lambda h: F.lit(1).cast("long"))]


def maybe_similar(a: str, b: str, percent: int) -> Column:
    """False only for lines that are not ``similar``: a word edit changes at most two characters' counts."""
    most = F.floor(F.greatest(f"{a}size", f"{b}size") * (100 - percent) / 100)
    high, both = (F.col(f"{a}{odd}").bitwiseXOR(F.col(f"{b}{odd}")) for odd in ("odd_high", "odd_all"))
    return F.bit_count(high) + F.bit_count(high.bitwiseXOR(both)) <= 2 * most


def slices_maybe_similar(percent: int) -> Column:
    """False only where no line of slice ``a`` is similar to one of slice ``b``, by their sizes and common bits."""
    def apart(odd: str) -> Column:
        return sum((F.bit_count(F.col(f"{x}.all_{odd}").bitwiseAND(F.bitwise_not(f"{y}.any_{odd}"))) for x, y in ("ab", "ba")), F.lit(0))

    most = F.floor(F.greatest("a.longest", "b.longest") * (100 - percent) / 100)
    close = (F.col(f"{x}.longest") * 100 >= F.col(f"{y}.shortest") * percent for x, y in ("ab", "ba"))
    return next(close) & next(close) & (apart("high") + apart("low") <= 2 * most)


def word_levels(rows: DataFrame) -> bytes:
    """How frequent words are, on a logarithmic scale from 0 to 127, by the low bits of their hash.

    Only the order in which lines choose their keys depends on it, so an estimate is enough:
    it decides how many lines are compared, not which are found.
    """
    words = rows.sample(SAMPLE, seed=1).select(F.explode(split_words(F.col("_text"))).alias("word"))
    slot = F.xxhash64("word").bitwiseAND(F.lit(SLOTS - 1))
    levels = bytearray(SLOTS)
    for at, n in words.groupBy(slot.alias("slot")).count().collect():
        levels[at] = min(127, int(3 * math.log2(n + 1)))
    return bytes(levels)


def _run(level: Column, run: Column, bits: int = 55) -> Column:
    """A run of words as a number: its frequency above, and ``bits`` bits of its hash."""
    return F.shiftleft(level, bits).bitwiseOR(run.bitwiseAND(F.lit((1 << bits) - 1)))


def _entry(table: bytes, at: Column) -> Column:
    """The number at a place of a table, counted from 0."""
    return F.ascii(F.substring(F.lit(table), at.cast("int") + 1, F.lit(1)).cast("string")).cast("long")


def word_runs(line: Column, levels: bytes) -> Column:
    """The words of a line as numbers that carry their level."""
    def leveled(word: Column) -> Column:
        return _run(_entry(levels, word.bitwiseAND(F.lit(SLOTS - 1))), word)

    return F.transform(F.transform(split_words(line), lambda word: F.xxhash64(word)), leveled)


def word_pairs(words: str | Column) -> Column:
    """Neighbouring words as numbers: how frequent both words are above ``KEY_BITS`` bits of a hash."""
    n = F.size(words)
    return F.zip_with(F.slice(words, F.lit(1), n - 1), F.slice(words, F.lit(2), n), lambda a, b: _run(
        F.shiftright(a, 55) + F.shiftright(b, 55), F.xxhash64(a, b), KEY_BITS))


def frequent_pairs(rows: DataFrame, levels: bytes) -> bytes:
    """A table that marks the slots of the most frequent word pairs, four slots a byte.

    A phrase that many lines hold makes pairs of rare words frequent, which the frequency of
    words does not tell. Like that, it only decides in which order lines choose their keys.
    """
    lines = rows.sample(SAMPLE, seed=1).select(F.explode(F.split("_text", "\n")).alias("line")).distinct()
    runs = lines.select(word_runs(F.col("line"), levels).alias("words")).where(F.size("words") > 1)
    slot = F.col("pair").bitwiseAND(F.lit(PAIR_SLOTS - 1)).alias("slot")
    counts = runs.select(F.explode(F.array_distinct(word_pairs("words"))).alias("pair")).groupBy("pair").count()
    marks = bytearray(PAIR_SLOTS // 4)
    for at, _ in counts.where("count > 2").orderBy(F.desc("count"), "pair").limit(FREQUENT_PAIRS).select(slot, "count").collect():
        marks[at >> 2] |= 1 << (at & 3)
    return bytes(marks)


def meeting_keys(words: str, percent: int, width: int, frequent: bytes = b"") -> Column:
    """The rarest runs of ``width`` words (1 or 2) of a line, as many as make near lines share one.

    Any order does that if it is the same for all lines. Pairs marked as ``frequent`` come last.
    """
    def last_if_frequent(pair: Column) -> Column:
        slot = pair.bitwiseAND(F.lit(PAIR_SLOTS - 1))
        mark = F.call_function("shiftright", _entry(frequent, F.shiftright(slot, 2)), slot.bitwiseAND(F.lit(3)).cast("int"))
        return F.shiftleft(mark.bitwiseAND(F.lit(1)), KEY_BITS + 8).bitwiseOR(pair)

    runs, n = F.col(words), F.size(words)
    needed = F.floor(n * (100 - percent) / 100) + 1
    if width == 2:
        runs = F.transform(word_pairs(words), last_if_frequent) if frequent else word_pairs(words)
        needed = F.greatest(2 * needed - 1, 2 * F.floor((n + 1) * (100 - percent) / 100))
    rarest = F.slice(F.sort_array(runs), F.lit(1), needed.cast("int"))
    # The order is no longer needed, and numbers without it take less space.
    return F.array_distinct(F.transform(rarest, lambda run: run.bitwiseAND(F.lit((1 << KEY_BITS) - 1))) if width == 2 else rarest)


def line_table(rows: DataFrame, min_words: int, percent: int) -> DataFrame:
    """A row per line that has a word: where it stands and what it says.

    ``line`` is the hash of all words, or below ``min_words`` of the text itself, as there a
    sign can make the difference. Only lines of ``min_words`` or more have ``keys``, the
    hashes to meet others by, ``code``, one of 128 characters for each word, and ``odd_words``.
    """
    levels = word_levels(rows)

    def hashes(line: Column) -> Column:
        return F.struct(
            word_runs(line, levels).alias("hashes"), F.xxhash64(F.trim(line, F.lit(" \t\r"))).alias("exact"))

    # Pairs of words are the better keys, but only if the changes allowed cannot spoil all of them.
    width = 2 if min_words > 1 and all(2 * (n * (100 - percent) // 100) < n - 1 for n in range(min_words, min_words + 200)) else 1
    keys = meeting_keys("hashes", percent, width, frequent_pairs(rows, levels) if width == 2 else b"")
    code = F.array_join(F.transform("hashes", lambda h: F.char(h.bitwiseAND(F.lit(127)))), "")
    odd_high, odd_all = odd_words("hashes")
    long = F.size("hashes") >= min_words
    # All lines are hashed before they become rows: a filter on rows would hash them a second time.
    return (
        rows.select("_row", "_id", F.posexplode(F.transform(F.split("_text", "\n"), hashes)).alias("pos", "found"))
        .select("_row", "_id", "pos", "found.*")
        .where(F.size("hashes") > 0)
        .select(
            "_row", "_id", "pos", F.when(long, F.xxhash64("hashes")).otherwise(F.col("exact")).alias("line"),
            F.when(long, keys).alias("keys"), F.when(long, code).alias("code"),
            F.when(long, odd_high).alias("odd_high"), F.when(long, odd_all).alias("odd_all"))
    )


def near_lines(found: DataFrame, percent: int) -> DataFrame:
    """``[line, other]``: links that join all different lines that are nearly equal into groups.

    ``found`` may hold copies of a line. Among the lines that share a key every one is first
    compared with one of them, the hub, which makes one group of a mass of near copies. Then all
    lines that share a key and are still in different groups are compared, so no near pair is
    left out. Most keys belong to one line only, so keys are moved once, to find the others.
    """
    keys = found.select("line", F.length("code").alias("size"), F.explode("keys").alias("key"))
    of_key = Window.partitionBy("key")
    by_line = of_key.orderBy("line")
    parts = [stage(
        keys.where(F.pmod("key", F.lit(PARTS)) == part).select(
            "key", "line", "size", F.lag("line").over(by_line).alias("before"),
            F.first("line").over(by_line).alias("hub"), F.first("size").over(by_line).alias("hub_size"), F.max("line").over(of_key).alias("last"))
        .where("line <> hub and line <> before")
        .select("key", "line", "size", "hub", "hub_size", F.expr("before <> hub or line <> last").alias("several")), "shared_keys")
        for part in range(PARTS)]
    shared = reduce(DataFrame.unionByName, parts)
    meeting = shared.select("line").unionByName(shared.select(F.col("hub").alias("line"))).distinct()
    codes = stage(found.select("line", "code", F.length("code").alias("size"), "odd_high", "odd_all").join(meeting, "line", "left_semi").dropDuplicates(["line"]), "codes")
    others = codes.select(*(F.col(c).alias("other" if c == "line" else f"other_{c}") for c in codes.columns))

    def sized(a: str, b: str) -> Column:
        return F.least(a, b) * 100 >= F.greatest(a, b) * percent

    def compare(pairs: DataFrame) -> DataFrame:
        return (
            pairs.join(codes.select("line", "code"), "line").join(others.select("other", "other_code"), "other")
            .where(similar(F.col("code"), F.col("other_code"), percent)).select("line", "other")
        )

    def different(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.least("line", "other").alias("line"), F.greatest("line", "other").alias("other")).distinct()

    # Most lines that share a key are far from equal. A few bits tell, so their words need not be moved.
    with_hubs = [stage(
        different(part.where(sized("size", "hub_size")).select("line", F.col("hub").alias("other")))
        .join(codes.drop("code"), "line").join(others.drop("other_code"), "other")
        .where(maybe_similar("", "other_", percent)).select("line", "other"), "hub_pairs") for part in parts]
    near_hubs = stage(compare(different(reduce(DataFrame.unionByName, with_hubs))), "near_hubs")

    groups = components(near_hubs, "line", "other").withColumnRenamed("node", "line")
    nodes = codes.drop("code").join(groups, "line", "left").withColumn("root", F.coalesce("root", "line"))
    odd_low = F.col("odd_high").bitwiseXOR(F.col("odd_all"))

    def between_groups(part: DataFrame) -> DataFrame:
        placed = part.where("several").select("key", "line").join(nodes, "line")
        mixed = placed.groupBy("key").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo < hi").select("key")
        # Lines of one group travel together, in slices, so that pairs within a group are never made.
        slices = stage(
            placed.join(mixed, "key", "left_semi").groupBy("key", "root", F.pmod("line", F.lit(SLICES)).alias("slice"))
            .agg(
                F.collect_list(F.struct("line", "size", "odd_high", "odd_all")).alias("members"),
                F.min("size").alias("shortest"), F.max("size").alias("longest"),
                F.bit_and("odd_high").alias("all_high"), F.bit_or("odd_high").alias("any_high"),
                F.bit_and(odd_low).alias("all_low"), F.bit_or(odd_low).alias("any_low")), "mixed_keys")
        return (
            slices.alias("a").join(slices.alias("b"), F.expr("a.key = b.key and a.root < b.root") & slices_maybe_similar(percent))
            .select(F.explode("a.members").alias("a"), F.col("b.members").alias("members"))
            .select("a", F.explode("members").alias("b"))
            .where(sized("a.size", "b.size") & maybe_similar("a.", "b.", percent))
            .select(F.col("a.line").alias("line"), F.col("b.line").alias("other"))
        )

    pairs = []
    for part in parts:
        with temporary_tables(found.sparkSession):
            pairs.append(stage(different(between_groups(part)), "pairs", "snappy", True))
    return near_hubs.unionByName(compare(different(reduce(DataFrame.unionByName, pairs))))


def dedup_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS, percent: int = PERCENT
) -> DataFrame:
    """``docs`` without repeated lines, and ``removed_lines``, how many each one lost.

    Lines of ``min_words`` words or more that are equal or nearly so (``percent`` of the
    words unchanged) form groups, and so do shorter ones that are equal to the letter. Each
    group keeps the occurrence in the lowest document id, NULL first, and there the first.
    Lines without a word always stay. Every row of
    ``docs`` stays too, if need be with an empty text; a NULL text stays NULL. Repeated
    rows count as different documents. ``docs`` must number its rows alike each time it is
    read, as a scan of files does.
    """
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    with temporary_tables(docs.sparkSession):
        found = stage(line_table(rows.select("_row", F.col(doc_id).alias("_id"), F.col(text).alias("_text")), min_words, percent), "lines", "zstd")
        groups = components(near_lines(found, percent), "line", "other")
        lines = found.groupBy("line").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("_id", "_row", "pos")).alias("first"))
        grouped = stage(
            lines.join(groups.withColumnRenamed("node", "line"), "line", "left").where("copies > 1 or root is not null"), "repeated_lines")
        firsts = grouped.where("root is not null").groupBy("root").agg(F.min("first").alias("kept"))
        repeated = grouped.join(firsts, "root", "left").select("line", F.coalesce("kept", "first").alias("kept"))
        dropped = stage(
            found.select("_row", "pos", "line").join(repeated, "line")
            .where("_row <> kept._row or pos <> kept.pos")
            .groupBy("_row").agg(F.collect_list("pos").alias("_dropped")), "dropped_lines", "snappy", True)
    lines_of = F.split(text, "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines_of) - 1), "_dropped")
    rest = F.array_join(F.transform(stay, lambda i: F.get(lines_of, i)), "\n")
    return (
        rows.join(dropped, "_row", "left")
        .withColumn(text, F.when(F.col("_dropped").isNull(), F.col(text)).otherwise(rest))
        .withColumn("removed_lines", F.coalesce(F.size("_dropped"), F.lit(0)))
        .drop("_row", "_dropped")
    )
