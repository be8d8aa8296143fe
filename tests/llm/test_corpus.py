"""Corpus operators on small rows that the tests make up, odd ones included, against plain computations."""

import math
import os
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rawreport.llm import line_dedup, words
from rawreport.llm.fingerprints import PrefixHashes, edited, fingerprints, likeness
from rawreport.llm.language_model import backoff_scores
from rawreport.llm.line_dedup import dedup_lines
from rawreport.llm.mixing import mix_sources, source_targets
from rawreport.llm.near_duplicates import near_duplicates
from rawreport.llm.packing import pack
from rawreport.llm.quality import judge_quality
from rawreport.llm.shards import shard
from rawreport.llm.toxicity import fit_toxicity
from rawreport.llm.warc import derivatives, describe, plain_text, write_warc
from rawreport.operators.staging import stage

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(n, seed):
    """``n`` made-up words."""
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(list("abcdefghij"), 4)) for _ in range(n))


BASE = sentence(60, 1)
TEXTS = [
    None, "", " \n\t", "one", "One", "one two three", BASE, BASE, BASE.upper(), BASE.replace(BASE.split()[30], "changed", 1),
    sentence(60, 2), "same line of seven words right here\nown " + sentence(20, 3), "same line of seven words right here\nelse " + sentence(20, 4),
    "é ü ß 日本語 🎉 " * 4, " ".join(["again"] * 50), sentence(3000, 5), BASE + "\n" + sentence(5, 6),
]
ROWS = [(i, t, "s1" if i % 3 else None, "extra", 7) for i, t in enumerate(TEXTS)] + [(6, BASE, "s1", "extra", 7), (None, "one", "s2", None, None)]
SCHEMA = "doc_id long, text string, source string, shard string, n_words long"  # two names that results also use


@pytest.fixture(scope="module")
def docs(spark):
    path = os.path.join(spark.conf.get("spark.checkpoint.dir"), "made-up-documents")
    spark.createDataFrame(ROWS, SCHEMA).repartition(3).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    found = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(found[i : i + 5]) for i in range(len(found) - 4)} or ({tuple(found)} if found else set())


def test_words_and_ngrams_equal_those_of_a_regular_expression():
    seen = {}
    for at, part in words.text_slices(pa.array(TEXTS)):
        grams, bounds = part.ngrams(2)
        for i in range(part.n):
            want = WORD.findall(TEXTS[at + i] or "")
            own = part.words[part.bounds[i] : part.bounds[i + 1]]
            assert len(own) == len(want)
            pairs = list(zip(want, want[1:]))
            for key, value in [*zip(own, want), *zip(grams[bounds[i] : bounds[i + 1]], pairs, strict=True)]:
                assert seen.setdefault(int(key), value) == value


def test_near_duplicates_equal_brute_force(docs, none):
    sets = [(r[0], shingles(r[1])) for r in ROWS]
    root = list(range(len(sets)))
    for _ in sets:
        for i, (_, a) in enumerate(sets):
            for j, (_, b) in enumerate(sets):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    smallest = {r: min((sets[i][0] for i in range(len(sets)) if root[i] == r and sets[i][0] is not None), default=None) for r in root}
    want = Counter((sets[i][0], len(sets[i][1]), smallest[root[i]]) for i in range(len(sets)))
    assert Counter(map(tuple, near_duplicates(docs).collect())) == want
    assert near_duplicates(none).count() == 0


def test_large_group_of_near_copies_is_one_class(spark, monkeypatch):
    from rawreport.llm import near_duplicates as module

    monkeypatch.setattr(module, "BLOCK", 16)
    parts = BASE.split()
    rows = [(i, " ".join(parts[:40] + [f"w{i}"] + parts[40:])) for i in range(60)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size=2).collect()
    assert {r.component_id for r in found} == {0}


def test_fingerprints_follow_the_next_text(spark, docs, none):
    a, b = PrefixHashes("xxabcdefgh"), PrefixHashes("abcdefg")
    assert a.extension(2, b, 0) == 7 and a.same_span(3, b, 1, 4) and not a.same_span(2, b, 1, 4)
    assert likeness(PrefixHashes(BASE), PrefixHashes(BASE.replace("a", "z", 1))) > 0.9
    order = sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    got = {(r.doc_id, r.n_chars): r for r in fingerprints(docs).collect()}
    for row, after in zip(order, order[1:] + order[:1]):
        import hashlib

        found = got[row[0], len(row[1] or "")]
        assert found.edited_sha256 == hashlib.sha256(edited(row[1] or "", after[1] or "").encode()).hexdigest()
        assert (found.near_next == 1) == ((row[1] or "") == (after[1] or ""))
    assert fingerprints(none).count() == 0


def test_likeness_finds_shared_text_behind_long_insertions():
    parts = sentence(600, 7), sentence(200, 8)
    longer = PrefixHashes(parts[0][:50] + parts[1] + parts[0][50:-40] + "changed" + parts[0][-33:])
    assert likeness(PrefixHashes(parts[0]), longer) > 0.98 * len(parts[0]) / longer.n


def test_repeated_lines_stay_once(docs, none):
    rows = dedup_lines(docs).collect()
    assert len(rows) == len(ROWS)
    kept = Counter(line for r in rows if r.text for line in r.text.split("\n"))
    assert kept["same line of seven words right here"] == 1 and kept[BASE] == 1 and kept["one"] == kept["One"] == 1
    assert {r.doc_id for r in rows if r.text is None} == {0}
    assert next(r for r in rows if r.doc_id == 10).text == TEXTS[10]
    assert dedup_lines(none).count() == 0


def test_repeats_of_short_lines_and_of_scripts_without_spaces(spark):
    path = os.path.join(spark.conf.get("spark.checkpoint.dir"), "made-up-short-lines")
    chinese = "今天下午我们在图书馆里一起读了三本新书"
    texts = ["Read more\nx = 1\n---", "Read more\nx != 1\n---", chinese, chinese.replace("三", "两"), "กา", "กี"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.mode("overwrite").parquet(path)
    rows = {r.doc_id: r.text for r in dedup_lines(spark.read.parquet(path)).collect()}
    assert [rows[i] for i in range(6)] == [texts[0], "x != 1\n---", chinese, "", "กา", "กี"]


def test_lines_with_a_tenth_of_their_words_changed_stay_once(spark):
    path = os.path.join(spark.conf.get("spark.checkpoint.dir"), "made-up-lines")
    lines = []
    for seed, n in enumerate([10, 20, 35, 60, 110] * 8):
        original = sentence(n, 1000 + seed)
        changed = original.split()
        for at in np.random.default_rng(seed).choice(n, n // 10, replace=False):
            changed[at] = "changed"
        lines += [original, " ".join(changed)]
    spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").write.mode("overwrite").parquet(path)
    rows = {r.doc_id: r for r in dedup_lines(spark.read.parquet(path)).collect()}
    assert all(rows[i].text == lines[i] for i in range(0, len(lines), 2))
    assert sum(rows[i].text == "" for i in range(1, len(lines), 2)) >= 0.97 * len(lines) / 2


def test_lines_with_a_fifth_of_their_words_changed_stay_once(spark):
    path = os.path.join(spark.conf.get("spark.checkpoint.dir"), "made-up-threshold-lines")
    lines = []
    for seed, n in enumerate([5, 9, 10, 20, 35, 60, 110] * 8):
        original = sentence(n, 2000 + seed)
        changed = original.split()
        for k in range(n // 5):
            changed[5 * k + 2] = f"changed{seed}x{k}"
        lines += [original, " ".join(changed)]
    spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").write.mode("overwrite").parquet(path)
    rows = {r.doc_id: r.text for r in dedup_lines(spark.read.parquet(path)).collect()}
    assert [rows[i] for i in range(len(lines))] == [line if i % 2 == 0 else "" for i, line in enumerate(lines)]


def test_near_lines_meet_though_other_lines_with_their_words_are_more_frequent(spark):
    path = os.path.join(spark.conf.get("spark.checkpoint.dir"), "made-up-frequent-lines")
    own = sentence(10, 3000).split()
    near = [" ".join(own), " ".join(own[:9] + ["changed"])]
    frequent = [" ".join([sentence(9, 3001 + i), *own[i : i + 3], sentence(9, 3101 + i)]) for i in range(8)]
    spark.createDataFrame(list(enumerate(near + frequent * 3)), "doc_id long, text string").write.mode("overwrite").parquet(path)
    rows = {r.doc_id: r.text for r in dedup_lines(spark.read.parquet(path)).collect()}
    assert [rows[i] for i in range(10)] == [near[0], "", *frequent]


def test_the_keys_of_a_line_are_stored_once(docs, monkeypatch):
    stored = []
    monkeypatch.setattr(line_dedup, "stage", lambda df, *name: stored.append(df.columns) or stage(df, *name))
    assert dedup_lines(docs).count() == len(ROWS)
    assert sum("keys" in columns for columns in stored) == 1


def test_only_the_dropped_lines_stay_stored(spark, docs):
    folder = spark.conf.get("spark.checkpoint.dir").removeprefix("file:")
    before = set(os.listdir(folder))
    left = dedup_lines(docs)
    assert [name.split("-")[0] for name in set(os.listdir(folder)) - before] == ["dropped_lines"]
    assert left.count() == len(ROWS)


def test_lines_do_not_meet_by_a_phrase_that_many_hold(spark, monkeypatch):
    """Made-up lines that have nothing in common but a phrase of rare words."""
    monkeypatch.setattr(line_dedup, "SAMPLE", 1.0)
    phrase = sentence(8, 7000)
    lines = [f"{sentence(20, 7100 + i)} {phrase} {sentence(20, 7300 + i)}" for i in range(60)]
    rows = spark.createDataFrame([(i, i, line) for i, line in enumerate(lines)], "_row long, _id long, _text string")
    keys = Counter(key for r in line_dedup.line_table(rows, 5, 80).collect() for key in r.keys)
    assert len(keys) > 500 and max(keys.values()) < 20


def test_bits_of_a_line_rule_out_far_lines_only(spark):
    """Made-up lines, each with a copy that has up to a fifth of its words changed or left out."""
    lines = []
    for seed, n in enumerate([6, 12, 30, 60, 90] * 6):
        words_of = sentence(n, 5000 + seed).split()
        drop = seed % 2
        lines += [words_of, [w if i % 5 != 2 else f"changed{seed}x{i}" for i, w in enumerate(words_of) if not (drop and i % 5 == 2)]]
    rows = spark.createDataFrame([(i, i, " ".join(line)) for i, line in enumerate(lines)], "_row long, _id long, _text string")
    found = line_dedup.line_table(rows, 5, 80).withColumn("size", F.length("code"))
    pairs = found.alias("a").join(found.alias("b"), F.expr("a._id < b._id and 100 * least(a.size, b.size) >= 80 * greatest(a.size, b.size)"))
    judged = pairs.select(
        line_dedup.similar(F.col("a.code"), F.col("b.code"), 80).alias("near"), line_dedup.maybe_similar("a.", "b.", 80).alias("maybe"))
    n = Counter((r.near, r.maybe) for r in judged.collect())
    assert n[True, False] == 0 and n[True, True] == 30 and n[False, False] > 4 * n[False, True]


def word_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_kept_lines_equal_a_comparison_of_all_pairs(spark):
    """Made-up lines of few different words, with words replaced, left out and put in."""
    draw = np.random.default_rng(11)
    vocabulary = sentence(60, 4000).split()
    lines = [list(draw.choice(vocabulary, draw.integers(5, 18))) for _ in range(40)]
    for line in lines[:40]:
        for _ in range(2):
            near = list(line)
            for _ in range(draw.integers(1, 4)):
                at, how = draw.integers(len(near)), draw.integers(3)
                near[at : at + (how != 1)] = [] if how == 0 and len(near) > 5 else [draw.choice(vocabulary)]
            lines.append(near)
    root = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            if 100 * word_edits(a, b) <= 20 * max(len(a), len(b)) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    path = os.path.join(spark.conf.get("spark.checkpoint.dir"), "made-up-varied-lines")
    texts = [(i, " ".join(line)) for i, line in enumerate(lines)]
    spark.createDataFrame(texts, "doc_id long, text string").write.mode("overwrite").parquet(path)
    kept = {r.doc_id for r in dedup_lines(spark.read.parquet(path)).collect() if r.text}
    assert kept == set(root) and len(kept) < len(lines)


def test_one_document_of_each_group_stays(spark, docs):
    kept = Counter(r.text for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect())
    same = [t for t in TEXTS if (t or "").lower().startswith(BASE[:100])]
    assert sum(kept[t] for t in set(same)) == 1
    assert kept["one"] + kept["One"] == 1  # also under a NULL id
    assert kept[None] == kept[""] == 1 and kept[TEXTS[10]] == 1


def test_backoff_scores_equal_a_plain_count(docs, none):
    tokens = [WORD.findall((r[1] or "").translate({c: c + 32 for c in range(65, 91)})) for r in ROWS]
    one, two = Counter(w for t in tokens for w in t), Counter(p for t in tokens for p in zip(t, t[1:]))
    want = Counter()
    for row, t in zip(ROWS, tokens):
        own, own_pairs, total = Counter(t), Counter(zip(t, t[1:])), 0.0
        for i, w in enumerate(t):
            score = max(one[w] - own[w], 0.5) / max(one.total() - len(t), 1)
            if i:
                pair, first = two[t[i - 1], w] - own_pairs[t[i - 1], w], one[t[i - 1]] - own[t[i - 1]]
                score = pair / first if pair and first else 0.4 * score
            total += math.log10(score)
        want[row[0], len(t), round(total / len(t), 6) if t else None] += 1
    got = Counter((r[0], r[1], None if r[2] is None else round(r[2], 6)) for r in backoff_scores(docs).collect())
    assert got == want and backoff_scores(none).count() == 0


def test_quality_counts_and_verdicts(spark, docs, none):
    good = spark.createDataFrame([(6,), (10,)], "doc_id long")
    rows = {r.doc_id: r for r in judge_quality(docs, good).collect()}
    assert rows[14].n_words == rows[14].n_repeat_words == 50 and rows[14].base_failed and not rows[14].kept
    assert rows[0].n_words == 0 and rows[0].base_failed and rows[10].kept and rows[10].word_chars == 240
    assert judge_quality(none, good).count() == 0


def test_mix_meets_targets_and_reruns_agree(spark, docs, none):
    assert source_targets({"a": 100, "b": 100, None: 100}) == {"a": 187.5, "b": 75.0, None: 37.5}
    assert source_targets({"a": 10, "b": 190}) == {"a": 30.0, "b": 170.0}
    many = spark.range(9000).select("id", F.lit("w w w").alias("text"), F.when(F.col("id") % 3 > 0, "hot").alias("source"))
    runs = [mix_sources(df, "id").select("id", "source", "size", "target", "copies").collect() for df in (many, many.repartition(5))]
    assert Counter(runs[0]) == Counter(runs[1])
    for source in ("hot", None):
        own = [r for r in runs[0] if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= 3 and max(r.copies for r in own) <= 3
    assert mix_sources(docs).count() == len(ROWS) and mix_sources(none).count() == 0


def test_shards_are_even_and_keep_equal_texts_together(spark, docs, none):
    many = spark.range(5000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab "), (F.col("id") % 900).cast("int")).alias("text"))
    rows = shard(many, shards=4).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert sizes.max() <= 1.02 * sizes.min() and rows.groupby("text_crc32")["shard"].nunique().max() == 1
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in rows.groupby("shard"))
    assert shard(docs).count() == len(ROWS) and shard(none).count() == 0


def test_archive_derivatives_refer_to_their_response(spark, tmp_path):
    page = "<html lang=en><head><title>A &amp; B</title><style>p{}</style></head><body><p>One<br>two <a href='/x'>three</a><!-- no --></body>"
    assert plain_text(page) == "A & B\nOne\ntwo three"
    rows = [(1, "http://example.com/", page, "<urn:uuid:1>", "sha1:AAAA"), (2, None, None, None, None)]
    made = derivatives(spark.createDataFrame(rows, "key long, target_uri string, payload string, record_id string, payload_digest string"))
    first = made.where("key = 1").collect()
    assert {r.refers_to for r in first} == {"<urn:uuid:1>"} and {r.source_digest for r in first} == {"sha1:AAAA"}
    assert made.count() == 4
    write_warc(made.coalesce(1), str(tmp_path / "w"), "2024-01-01T00:00:00Z")
    import gzip

    (name,) = [n for n in os.listdir(tmp_path / "w") if n.startswith("part")]
    data, found = gzip.decompress((tmp_path / "w" / name).read_bytes()), 0
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        n = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert rest[n : n + 4] == b"\r\n\r\n"
        data, found = rest[n + 4 :], found + 1
    assert found == 4


def test_one_long_document_does_not_keep_its_source_off_target(spark):
    # Source "a" has a document with a quarter of its words, and its target is not a whole multiple of its size.
    rows = [(i, "w " * (20 + i % 7), "a") for i in range(60)] + [(60, "w " * 460, "a")] + [(100 + i, "w " * (30 + i % 9), "b") for i in range(90)]
    for shift in range(0, 3000, 1000):
        mixed = mix_sources(spark.createDataFrame([(i + shift, t, s) for i, t, s in rows], "doc_id long, text string, source string"))
        for row in mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target")).collect():
            assert abs(row.taken - row.target) <= 40


def test_archive_metadata_keeps_source_headers(spark):
    row = (1, "http://example.com/", "<p>x", {"Content-Type": "text/html", "WARC-IP-Address": "192.0.2.1"})
    made = derivatives(spark.createDataFrame([row, (2, None, None, None)], "key long, target_uri string, payload string, headers map<string,string>"))
    blocks = {r.key: r.block for r in made.where("warc_type = 'metadata'").collect()}
    found = dict(re.findall(r"source-header: (.*?): (.*)\r\n", blocks[1]))
    assert found == row[3] and blocks[2] == ""


@pytest.mark.parametrize("piece", ["<a ", "<", "<title>", "<!", "<html lang ", "<script ", "<a href='", "</p ", "<h1"])
def test_a_page_of_unclosed_tags_takes_no_time(piece):
    page = piece * (1_000_000 // len(piece))
    began = time.process_time()
    describe(page), plain_text(page)
    assert time.process_time() - began < 5


def test_packed_pieces_rebuild_every_document(docs, none):
    from tokenizers import Tokenizer

    tokens = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    marked = docs.where("doc_id = 0").withColumn("text", F.lit("end <|endoftext|> and <|endoftext|><|other|> <|endoftext"))
    docs, texts = docs.unionByName(marked), [*(r[1] for r in ROWS), marked.first().text]
    assert 50256 in tokens.encode(texts[-1]).ids
    rows = pack(docs, length=64).orderBy("sequence_id", "offset").collect()
    line = np.concatenate([np.frombuffer(r.ids, "<u4") for r in rows]).tolist()
    assert [r.sequence_id * 64 + r.offset for r in rows] == np.cumsum([0] + [r.length for r in rows])[:-1].tolist()
    want = Counter(tuple(tokens.encode(t or "", add_special_tokens=False).ids + [1]) for t in texts)
    got, at = Counter(), 0
    for r in rows:
        if r.start == 0:
            got[tuple(line[at : at + r.doc_tokens])] += 1
            at += r.doc_tokens
    assert got == want and pack(none).count() == 0


def test_toxicity_on_held_out_rows(spark):
    # Made-up insults in made-up texts.
    rows = [(i, sentence(30, i) + (" you grobnik " + sentence(5, i + 1) if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    df = spark.createDataFrame(rows + [(None, None, 1), (900, "", None)], "doc_id long, text string, toxic int")
    model = fit_toxicity(df.where("doc_id < 300"))
    found = model.score(df, keep=("doc_id", "toxic")).collect()
    assert len(found) == 402 and all(0 <= r.score <= 1 for r in found)
    assert all((r.score >= 0.3) == bool(r.toxic) for r in found if r.doc_id and 300 <= r.doc_id < 400)


def test_pipeline_packs_the_small_tables(spark, data_root):
    rows = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert rows.count() > 0 and len(corpus_pipeline.STAGES) == 5
