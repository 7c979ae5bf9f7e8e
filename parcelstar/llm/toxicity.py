"""Toxic documents, and the sentences that make them so, learnt from labels of whole documents.

A label says that a document is toxic, not where. So a model scores sentences, and a document's
score is their noisy-or: the chance that at least one is toxic. Training raises the document's
likelihood, which pushes up the sentences that explain a toxic label and holds down every
sentence of a clean document. This is multiple-instance learning.

A sentence's features are its words and the first letters of longer ones, so unseen forms of a
known stem count too. Statistics over the labelled sample choose the features that tell the classes
apart. Each training step sums the gradient over the sample's partitions.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.llm.tables import bounded_sample, fold, read, save

MAX_TRAINING_DOCS = 20_000
MAX_FEATURES = 20_000
MIN_TOXIC_DOCS = 2
STEPS = 60
FOLDS = 5
_STEM = 5
_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"\w+")


def _features(sentence: str) -> set[str]:
    words = set(_WORD.findall(sentence))
    return words | {w[:_STEM] + "*" for w in words if len(w) > _STEM}


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each class that have a feature, by partition."""
    counts = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
            counts[toxic].update(_features((text or "").lower()))
    names = list(counts[0].keys() | counts[1].keys())
    yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([c[x] for x in names], pa.int64()) for c in counts)],
                                     ["feature", "clean", "toxic"])


def _evidence(clean: F.Column, toxic: F.Column, n_clean: int, n_toxic: int) -> F.Column:
    """How much better a feature's own rate of toxic documents explains its labels than the sample's."""
    both, share = clean + toxic, n_toxic / (n_clean + n_toxic)
    own = lambda n: F.when(n > 0, n * F.log(n / both)).otherwise(0.0)
    return own(toxic) + own(clean) - toxic * F.log(F.lit(share)) - clean * F.log(F.lit(1 - share))


def _bags(known: dict[str, int]):
    """Per document: its sentences that have known features, as one list of feature numbers with a -1
    after each sentence, and the number of other sentences."""
    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, rest = [], []
            for text in batch["text"].to_pylist():
                row, other = [], 0
                for sentence in _SENTENCE.findall((text or "").lower()):
                    found = [known[x] for x in _features(sentence) if x in known]
                    row += [*found, -1] if found else []
                    other += not found
                rows.append(row)
                rest.append(other)
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(rows, pa.list_(pa.int32())), pa.array(rest, pa.int64())],
                                             ["toxic", "bags", "others"])
    return bags


def _gradient(weights: np.ndarray):
    """The log-likelihood's gradient, by partition. The last weight is the bias of all sentences."""
    def gradient(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(weights))
        softplus, sigmoid = lambda z: np.logaddexp(0, z), lambda z: 1 / (1 + np.exp(-z))
        for batch in batches:
            toxic, others = batch["toxic"].to_numpy(), batch["others"].to_numpy()
            flat, ends = np.asarray(batch["bags"].flatten()), np.cumsum(np.asarray(pc.list_value_length(batch["bags"])))
            marks = flat == -1
            sentence = np.cumsum(marks) - marks
            doc = np.searchsorted(ends, np.flatnonzero(marks), side="right")
            used, at = flat[~marks], sentence[~marks]
            z = weights[-1] + np.bincount(at, weights[used], minlength=len(doc))
            # The log of the chance that no sentence is toxic.
            none = -np.bincount(doc, softplus(z), minlength=len(toxic)) - others * softplus(weights[-1])
            pull = np.where(toxic == 1, np.exp(none) / np.maximum(-np.expm1(none), 1e-12), -1.0)
            by_sentence = pull[doc] * sigmoid(z)
            total += np.bincount(used, by_sentence[at], minlength=len(weights))
            total[-1] += by_sentence.sum() + (pull * others).sum() * sigmoid(weights[-1])
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["gradient"])
    return gradient


def train(docs: DataFrame, labels: DataFrame) -> dict[str, float]:
    """Feature weights from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``; "" is the bias.

    At most ``MAX_TRAINING_DOCS`` labelled rows are used, drawn by a hash of their ids. Without
    labels of both classes no sentence is ever toxic.
    """
    rows = bounded_sample(labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int")), "doc_id",
                          MAX_TRAINING_DOCS)
    sample = save(docs.select("doc_id", "text").join(F.broadcast(rows), "doc_id")  # of a fixed size at most
                  .repartition(8, "doc_id").select("toxic", "text"), "labelled")
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return {"": -30.0}
    counts = sample.mapInArrow(_feature_counts, "feature string, clean bigint, toxic bigint").groupBy("feature") \
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where(F.col("toxic") >= MIN_TOXIC_DOCS)
    chosen = counts.orderBy(_evidence(F.col("clean"), F.col("toxic"), sizes[0], sizes[1]).desc(), "feature").limit(MAX_FEATURES)
    names = [r.feature for r in chosen.select("feature").collect()]

    bags = sample.mapInArrow(_bags({x: i for i, x in enumerate(names)}), "toxic int, bags array<int>, others bigint")
    bags = save(bags, "sentence-features")
    weights, squares = np.zeros(len(names) + 1), np.full(len(names) + 1, 1e-12)
    weights[-1] = -6.0
    n = sum(sizes.values())
    for _ in range(STEPS):
        parts = bags.mapInArrow(_gradient(weights), "gradient array<double>").toArrow()["gradient"]
        gradient = np.sum([np.asarray(p.values) for p in parts], axis=0) / n - 1e-5 * weights
        squares += gradient**2
        weights += gradient / np.sqrt(squares)
    return {**dict(zip(names, weights[:-1].tolist(), strict=True)), "": float(weights[-1])}


class Sentences:
    """Scores sentences with trained weights."""

    def __init__(self, weights: dict[str, float]):
        self._bias = weights[""]
        self._words = {x: w for x, w in weights.items() if x and x[-1] != "*"}
        self._stems = {x[:-1]: w for x, w in weights.items() if x[-1:] == "*"}
        self._clean = float(np.logaddexp(0, self._bias))

    def _weight(self, word: str) -> float:
        return self._words.get(word, 0.0) + (self._stems.get(word[:_STEM], 0.0) if len(word) > _STEM else 0.0)

    def score(self, text: str | None) -> float:
        """The chance that at least one sentence is toxic; 0 for a text without sentences."""
        if not text:
            return 0.0
        text = text.lower()
        telling = {w: x for w in set(_WORD.findall(text)) if (x := self._weight(w))}
        n, none = 0, 0.0
        for sentence in _SENTENCE.findall(text):
            found = telling.keys() & _WORD.findall(sentence)
            if found:
                none += np.logaddexp(0, self._bias + sum(telling[w] for w in found))
            else:
                n += 1
        return float(-np.expm1(-none - n * self._clean))

    def offending(self, text: str | None, least: float = 0.5) -> list[dict]:
        """The sentences with a score of at least ``least``: ``start``, ``end`` and ``score``."""
        out = []
        for m in _SENTENCE.finditer(text or ""):
            z = self._bias + sum(self._weight(w) for w in set(_WORD.findall(m[0].lower())))
            if (score := float(1 / (1 + np.exp(-z)))) >= least:
                out.append({"start": m.start(), "end": m.end(), "score": score})
        return out


def toxicity(text: F.Column, weights: dict[str, float]) -> F.Column:
    """``score`` of a text column, and its offending ``sentences`` where the score is 0.5 or more."""
    model = Sentences(weights)

    def judge(texts: pa.Array) -> pa.Array:
        rows = texts.to_pylist()
        scores = [model.score(t) for t in rows]
        return pa.array([{"score": s, "sentences": model.offending(t) if s >= 0.5 else []} for t, s in zip(rows, scores, strict=True)],
                        pa.struct([("score", pa.float64()), ("sentences", pa.list_(pa.struct([
                            ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))]))

    return F.arrow_udf(judge, "score double, sentences array<struct<start: int, end: int, score: double>>")(text)


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all ``documents``; a fifth of the labels, by crc32 of the id, is never learnt from.

    A null or empty text scores 0.
    """
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    weights = train(docs, labels.where(fold("doc_id", FOLDS) != 0))
    return (docs.select("doc_id", (fold("doc_id", FOLDS) == 0).alias("held_out"), toxicity(F.col("text"), weights).alias("t"))
            .select("doc_id", "held_out", "t.score", (F.col("t.score") >= 0.5).cast("int").alias("predicted"), "t.sentences"))
