"""Importance resampling, whole-document packing and the filter audit, on small rows that the
tests make up, against plain computations."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rawreport.llm import best_fit, resampling
from rawreport.llm.best_fit import pack_whole, place
from rawreport.llm.filter_audit import audit_filters
from rawreport.llm.resampling import resample

LOWER = {c: c + 32 for c in range(65, 91)}


def sentence(n, seed, letters="abcdefgh"):
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(list(letters), 2)) for _ in range(n))


TEXTS = [
    None, "", " \n\t", "one", "One, TWO-three: 4x", sentence(60, 1), sentence(60, 1), sentence(60, 2).upper(), "é ü ß 日本語 🎉 " * 9,
    " ".join(["again"] * 80), sentence(9000, 5), "x" * 5000 + " y", "it's <|endoftext|> here <|EndOfText|>. a_b $5 50%", "word... word!?* \x0b end",
    *(sentence(20 + 7 * i, 10 + i) for i in range(40)),
]
ROWS = [(i, t, ["s1", None, "", "s2"][i % 4], 3, "extra") for i, t in enumerate(TEXTS)] + [(5, TEXTS[5], "s2", 3, "extra"), (None, "one", "s1", None, None)]
# Two columns with names that results also use.
SCHEMA = "doc_id long, text string, source string, score int, part string"


@pytest.fixture(scope="module")
def docs(spark):
    path = os.path.join(spark.conf.get("spark.checkpoint.dir"), "made-up-texts")
    spark.createDataFrame(ROWS, SCHEMA).repartition(3).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def feature_buckets(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(found), [zlib.crc32(" ".join(found[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(found) - n + 1)]


@pytest.mark.parametrize("times", [resampling.HEAD_TIMES, 10**9])  # with frequent words, and with none
def test_resampling_matches_a_plain_count(docs, spark, monkeypatch, times):
    head = resampling.frequent_runs(docs.select("text"))
    assert (head.states[0] != 0).any() and (head.states[1] != 0).any()
    if times > 1000:
        monkeypatch.setattr(resampling, "frequent_runs", lambda texts: resampling.Head([], []))
    target = [sentence(300, 77), None, TEXTS[8]]
    got = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30).collect()
    features = [feature_buckets(r[1]) for r in ROWS]
    corpus, wanted = Counter(b for _, f in features for b in f), Counter(b for t in target for b in feature_buckets(t)[1])
    s, t = corpus.total(), wanted.total()
    rows = []
    for (doc_id, *_), (n, found) in zip(ROWS, features, strict=True):
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s + 10000) / ((corpus[b] + 1) * (t + 10000)))) for b in found)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(able[: 30 * len(able) // 100], 1):
        row[5] = rank
    assert Counter(map(tuple, got)) == Counter(map(tuple, rows))


def test_resampling_of_empty_tables(docs, none):
    assert resample(none, docs).count() == 0
    assert resample(docs, none).count() == len(ROWS)


def test_runs_continue_from_known_states():
    column = pa.array(["the cat sat on the cat mat the cat sat", "the", ""])
    (_, texts), = resampling.folded_slices(column)
    for head in (resampling.Head([b"the", b"cat", b"sat"], [b"the cat"]), resampling.Head([], [])):
        found = Counter(b for _, buckets in resampling.run_buckets(resampling.Runs(texts), head) for b in buckets.tolist())
        assert found == Counter(b for t in column.to_pylist() for b in feature_buckets(t)[1])


def test_packing_keeps_documents_whole(docs):
    length = 256
    rows = pack_whole(docs, length=length).collect()
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = Counter()
    for doc_id, text, *_ in ROWS:
        ids = np.array([*encode.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want.update((doc_id, at // length, at, ids[at : at + length].tobytes()) for at in range(0, len(ids), length))
    assert Counter((r.doc_id, r.piece, r.start, bytes(r.ids)) for r in rows) == want
    held = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.length == len(r.ids) // 4 and r.offset == held.get(r.sequence_id, 0)
        held[r.sequence_id] = r.offset + r.length
    assert max(held.values()) <= length
    assert len(held) <= 1.03 * sum(held.values()) / length + 1


def test_packing_an_empty_table(none):
    assert pack_whole(none).count() == 0


def test_long_texts_are_read_in_steps(monkeypatch):
    words = best_fit.word_ids(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = (sentence(500, 3) + " " + "z" * 300 + "\n").encode()
    whole = words.encode(text)
    monkeypatch.setattr(best_fit, "STEP", 64)
    monkeypatch.setattr(best_fit, "REMEMBERED", 10)
    assert words.encode(text) == whole


def test_each_size_goes_where_squares_stay_smallest():
    sizes = np.random.default_rng(1).integers(1, 33, 200)
    sequence, offset = place(sizes, 32)
    gaps, left, room = {}, int(sizes.sum()), 0  # free space of every sequence, full ones included
    squares = lambda g: sum(n * n for gap, n in Counter(g.values()).items() if gap)
    for i in np.argsort(-sizes, kind="stable"):
        size, at = int(sizes[i]), int(sequence[i])
        after = {s: squares(gaps | {s: g - size}) for s, g in gaps.items() if g >= size}
        fresh = squares(gaps | {len(gaps): 32 - size})
        assert offset[i] == 32 - gaps.get(at, 32)
        if at in gaps:
            assert after[at] == min(after.values()) and (after[at] <= fresh or room >= left)
        else:
            assert not after or (fresh < min(after.values()) and room < left)
            room += 32
        gaps[at] = gaps.get(at, 32) - size
        left, room = left - size, room - size


def failing(text, repeated):
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {
        "A": len(found) < 50, "B": 100 * len(set(found)) < 65 * len(found), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search(r"[#$%&*|]", text), "E": repeated}
    return {f for f, fails in tests.items() if fails}


def test_audit_matches_applying_the_filters(docs, spark):
    labels = [(i, i % 3 % 2, i % 2) for i in range(0, 54, 2)] + [(5, None, 1), (5, 1, None), (None, 1, 1), (10_000, 1, 1)]
    got = audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    first = {}
    for doc_id, text, *_ in ROWS:
        key = -1 if doc_id is None else doc_id
        first[text or ""] = min(first.get(text or "", key), key)
    by_part = {}
    for doc_id, text, part, *_ in ROWS:
        mine = [x for x in labels if x[0] is not None and x[0] == doc_id]
        repeated = (-1 if doc_id is None else doc_id) > first[text or ""]
        by_part.setdefault(part or "", []).append(
            (failing(text or "", repeated), any(x[1] == 1 for x in mine), any(x[2] == 1 for x in mine)))
    want = {}
    for part, found in by_part.items():
        total = Counter()
        for order in map("".join, permutations("ABCDE")):
            rest = found
            for step, f in enumerate(order, 1):
                gone, rest = [d for d in rest if f in d[0]], [d for d in rest if f not in d[0]]
                total[f] += len(gone)
                want[part, order, step] = [
                    len(rest), len(gone), sum(f in d[0] for d in found) - len(gone), sum(d[0] == {f} for d in found),
                    sum(d[1] for d in gone), sum(d[2] for d in gone)]
        for (p, order, step), row in want.items():
            if p == part:
                row.append(total[order[step - 1]])
    assert len(got) == len(want)
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in got} == want


def test_audit_of_empty_tables(docs, none, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(none, labels).count() == 0
    assert {(r.good_lost, r.toxic_lost) for r in audit_filters(docs, labels).collect()} == {(0, 0)}
