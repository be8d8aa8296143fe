"""Toxicity scores: boosted trees over dense features of a text, calibrated to probabilities.

The features are how densely a text uses words of a lexicon, also when they are disguised
(``1d10t``, ``i.d.i.o.t``), how near to them it addresses the reader, and its share of
capitals, shouted words and punctuation. The lexicon is learned from labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawreport.operators.staging import stage
from rawreport.session import ship_package

#: At most so many labelled documents are learned from, those whose ids hash lowest.
SAMPLE = 20_000
LEXICON = 200
#: Every CALIBRATION-th document of the sample calibrates the trees instead of growing them.
CALIBRATION = 4

FEATURES = ["hits", "density", "kinds", "disguised", "addressed", "capitals", "shouted", "exclaimed", "punctuation", "words"]

#: Words that address the reader in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine deinen euch euer ihr sie tu te toi ton ta tes vous votre vos "
    "tú ti usted ustedes vosotros tus".split())
#: Digits and signs that stand in for letters.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "|": "i"})
_EDGES = re.compile(r"^[^\w@$|]+|[^\w@$|]+$")
_INNER = re.compile(r"(?<=\w)[.\-_*+](?=\w)")
_CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]")
_NEAR = 3
#: Lengths of word beginnings that can stand in the lexicon.
STEMS = (4, 5)


def plain_word(word: str) -> str:
    """A word in lower case without the punctuation around it."""
    return word.lower().strip(".,;:!?\"'()[]{}<>*-_#%&")


def undisguised(word: str) -> str:
    """A word with look-alike signs read as letters and separators inside it removed."""
    return _INNER.sub("", _EDGES.sub("", word.lower())).translate(DISGUISES)


def terms(word: str) -> list[str]:
    """What the lexicon may know a plain word by: itself, or its beginning, as words inflect."""
    return [word, *(word[:n] + "~" for n in STEMS if len(word) > n)]


def features(text: str, lexicon: frozenset[str]) -> tuple[float, ...]:
    """The values of FEATURES for one whole text; an empty text has zeros."""
    cased = text.split()
    if not cased:
        return (0.0,) * len(FEATURES)
    words = [w.lower() for w in cased]
    kinds, hidden = set(), set()
    for word in set(words):
        if not lexicon.isdisjoint(terms(plain_word(word))):
            kinds.add(word)
        elif not word.isalpha() and not lexicon.isdisjoint(terms(undisguised(word))):
            hidden.add(word)
    hits = [i for i, w in enumerate(words) if w in kinds or w in hidden] if kinds or hidden else []
    near = sum(any(plain_word(w) in SECOND_PERSON for w in words[max(0, i - _NEAR) : i + _NEAR + 1]) for i in hits)
    n, chars = len(words), len(text)
    marks = text.count("!") + text.count("?")
    return (float(len(hits)), len(hits) / n, float(len(kinds | hidden)), sum(words[i] in hidden for i in hits) / n, near / n,
            len(_CAPITALS.findall(text)) / chars, sum(map(str.isupper, cased)) / n, marks / n,
            (marks + sum(map(text.count, ".,;:*#$%&"))) / chars, float(np.log1p(n)))


def _featurize(batches: Iterator[pd.DataFrame], lexicon: frozenset[str]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        made = [features(t or "", lexicon) for t in batch["text"]]
        yield pd.concat([batch.drop(columns="text"), pd.DataFrame(made, columns=FEATURES, index=batch.index)], axis=1)


def _words_by_label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per batch, in how many toxic and other documents each word occurs."""
    for batch in batches:
        counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for text, label in zip(batch["text"], batch["label"], strict=True):
            counts[int(label)].update({t for w in set((text or "").split()) for t in terms(plain_word(w))})
        words = [w for w in counts[0].keys() | counts[1].keys() if w]
        yield pd.DataFrame({"word": words, "toxic": [counts[1][w] for w in words], "other": [counts[0][w] for w in words]})


@dataclass
class ToxicityModel:
    """A fitted lexicon, the trees, and the calibration of their output."""

    lexicon: frozenset[str]
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel

    def score(self, docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
        """``keep`` and ``score``: the probability, 0 to 1, that a text is toxic."""
        ship_package(docs.sparkSession)
        raw = _raw_scores(self.trees, _feature_rows(docs, text, keep, self.lexicon))
        return self.calibration.transform(raw).select(*keep, F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))


def _feature_rows(docs: DataFrame, text: str, keep: tuple[str, ...], lexicon: frozenset[str]) -> DataFrame:
    schema = ", ".join([f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep] + [f"{c} double" for c in FEATURES])
    return docs.select(*keep, F.col(text).cast("string").alias("text")).mapInPandas(partial(_featurize, lexicon=lexicon), schema)


def _raw_scores(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    ready = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    return trees.transform(ready).withColumn("raw", vector_to_array("probability")[1])


def fit_toxicity(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
                 sample: int = SAMPLE, lexicon_size: int = LEXICON) -> ToxicityModel:
    """Learn from documents whose ``label`` is 0 or 1; other rows are ignored.

    At most ``sample`` documents are used. A word or word beginning joins the lexicon if it
    is in at least 4 and 2% of the toxic documents of the sample, and clearly more often
    there than in others. Needs some documents of either label.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    rows = labelled.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
    chosen = rows.select(doc_id).distinct().orderBy(F.xxhash64(doc_id), doc_id).limit(sample)
    rows = stage(
        rows.join(F.broadcast(chosen), doc_id).select(
            F.col(text).cast("string").alias("text"), F.col(label).cast("double").alias("label"),
            (F.pmod(F.xxhash64(doc_id, F.lit(7)), F.lit(CALIBRATION)) == 0).alias("calibrates")), "labelled")
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(sizes) < 2:
        raise ValueError("learning toxicity needs documents labelled 0 and documents labelled 1")
    by_word = rows.select("text", "label").mapInPandas(_words_by_label, "word string, toxic long, other long")
    odds = (F.col("toxic") + 0.5) / sizes[1.0] / ((F.col("other") + 0.5) / sizes[0.0])
    known = by_word.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where(
        F.col("toxic") >= max(4, 0.02 * sizes[1.0]))
    lexicon = frozenset(r[0] for r in known.where(odds >= 4).orderBy(F.desc(F.col("toxic") * F.log(odds)), "word")
                        .limit(lexicon_size).collect())
    table = stage(_feature_rows(rows, "text", ("label", "calibrates"), lexicon).coalesce(4), "features")
    ready = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(table)
    trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, minInstancesPerNode=5, seed=11).fit(ready.where("not calibrates"))
    raw = _raw_scores(trees, table.where("calibrates"))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(raw)
    return ToxicityModel(lexicon, trees, calibration)
