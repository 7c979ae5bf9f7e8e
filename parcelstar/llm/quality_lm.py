"""A quality classifier: how surprising a text is to a language model of trusted text.

The model predicts each byte from the four before it, with interpolated modified Kneser-Ney
smoothing. Byte runs are counted in all trusted texts but those held back for the thresholds, and each
order's probabilities come from joins of its counts, sharded by context, with those of the order below.
A run of up to five bytes is its own 40-bit key. Workers hold the whole model if it is small. Of a larger
one they hold the frequent runs, and the other runs of a text get their probabilities by joins.

A document's perplexity is compared with that of trusted documents in its language that the model
never saw: it must lie between two of their quantiles. Repetition makes a text too predictable,
and signs, shouting or lists make it too surprising. A short text is judged as if followed by some
text of average surprise, so that a few odd words don't reject it. Where no trusted document tells what
is usual in a language, its documents are kept and marked as not judged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.llm.lookup import Lookup
from parcelstar.llm.tables import fold, read, save
from parcelstar.llm.text_hashes import byte_slices

ORDER = 5
IN_PLACE = 1_000_000  # longest runs that every worker holds
SHORT = 3  # workers hold all runs of up to so many bytes: UTF-8 text has a few million at most, however much there is
LEAST = 2  # occurrences that a run of full length needs to have a probability of its own
HELD_BACK = 4  # one in so many trusted documents sets the thresholds
TAIL = 0.002  # share of trusted documents beyond each threshold
MARGIN = 1.0  # of the mean surprise over the root of the number of texts, for thresholds set by few
PRIOR_BYTES = 200


def _runs(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each byte the key of the run that ends with it, zeros standing before a text."""
    keys = data.astype(np.uint64)
    for k in range(1, ORDER):
        keys[k:] |= data[:-k].astype(np.uint64) << np.uint64(8 * k)
    starts = bounds[:-1][np.diff(bounds) > 0]
    for k in range(ORDER - 1):
        at = starts + k
        at = at[at < len(data)]
        keys[at] &= np.uint64((1 << 8 * (k + 1)) - 1)
    return keys


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, bounds in byte_slices(batch["text"]):
            runs, counts = np.unique(_runs(data, bounds), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(counts)], ["run", "n"])


def _smoothed(counts: DataFrame, lower: DataFrame | None, order: int, least: int) -> tuple[DataFrame, DataFrame]:
    """``counts(run, n)`` of one order → its ``(run, p)``, for runs seen at least ``least`` times, and
    ``(context, rest)``, the weight that a context leaves to the order below, ``lower(run, p)``."""
    seen = {r.n: r["count"] for r in counts.where("n <= 4").groupBy("n").count().collect()}
    n1, n2, n3, n4 = (max(1, seen.get(i, 0)) for i in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    discounts = [min(max(d, 0.1), 0.9 * i) for i, d in enumerate((1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3), start=1)]
    own = F.when(F.col("n") >= least, F.col("n") - F.element_at(F.array(*map(F.lit, discounts)), F.least("n", F.lit(3)).cast("int"))) \
        .otherwise(0.0)
    keyed = counts.select("run", F.shiftright("run", 8).alias("context"), F.col("run").bitwiseAND((1 << 8 * (order - 1)) - 1).alias("suffix"),
                          "n", own.alias("own"))
    contexts = save(keyed.groupBy("context").agg(F.sum("n").alias("total"), (1 - F.sum("own") / F.sum("n")).alias("rest")), "contexts")
    joined = keyed.where(F.col("n") >= least).join(contexts, "context")
    if lower is None:
        joined = joined.withColumn("below", F.lit(1 / 256))
    else:
        joined = joined.join(lower.select(F.col("run").alias("suffix"), F.col("p").alias("below")), "suffix")
    return (save(joined.select("run", "n", (F.col("own") / F.col("total") + F.col("rest") * F.col("below")).alias("p")), "runs"),
            contexts.select("context", "rest"))


_Table = tuple[np.ndarray, np.ndarray]


class ByteModel:
    """Probability of bytes after up to four others, as far as a worker holds it."""

    def __init__(self, runs: list[_Table | None], rests: list[_Table | None], whole: bool):
        """Per order, from one byte on: log probabilities by run, and log weights left by context. If they aren't
        the ``whole`` model, the longest runs are only some, and tables as large as theirs are None."""
        tag = lambda keys: keys.astype(np.uint64) + np.uint64(1)  # a key of 0 would mean an empty slot
        lookup = lambda table: table and Lookup(tag(table[0]), table[1].astype(np.float32))
        self._runs, self._rests, self._whole = list(map(lookup, runs)), list(map(lookup, rests)), whole

    def surprise(self, texts: pa.Array) -> pa.StructArray:
        """Natural-log surprise and length in bytes of each text. Longest runs that the worker doesn't hold are left
        out of the surprise and listed, with their number and with their log probability ``below``, by short runs alone."""
        total, size = np.zeros(len(texts)), np.zeros(len(texts), dtype=np.int64)
        ends, rare = np.zeros(len(texts) + 1, dtype=np.int32), [(np.zeros(0, np.int64), np.zeros(0, np.float32), np.zeros(0, np.int64))]
        for row, data, bounds in byte_slices(texts):
            if not len(data):
                continue
            keys, logs = _runs(data, bounds), np.zeros(len(data), dtype=np.float32)
            left, asked = np.arange(len(data)), np.zeros(0, dtype=np.int64)
            for order in range(ORDER, 0, -1):
                runs, rests = self._runs[order - 1], self._rests[order - 1]
                if runs:
                    found = runs.get((keys[left] & np.uint64((1 << 8 * order) - 1)) + np.uint64(1), np.nan)
                    missing = np.isnan(found)
                    logs[left] += np.where(missing, 0, found)
                    left = left[missing]
                if rests:
                    logs[left] += rests.get(((keys[left] & np.uint64((1 << 8 * order) - 1)) >> np.uint64(8)) + np.uint64(1), 0.0)
                if order == ORDER and not self._whole:
                    asked = left
            logs[left] -= np.log(256)
            here = slice(row, row + len(bounds) - 1)
            if len(asked):
                owner = np.searchsorted(bounds, asked, side="right").astype(np.uint64) - np.uint64(1)
                pairs, first, n = np.unique(owner << np.uint64(8 * ORDER) | keys[asked], return_index=True, return_counts=True)
                rare.append((keys[asked[first]].view(np.int64), logs[asked[first]], n))
                ends[row + 1:row + len(bounds)] = np.bincount((pairs >> np.uint64(8 * ORDER)).astype(np.int64), minlength=len(bounds) - 1)
                logs[asked] = 0
            sums = np.concatenate([[0.0], np.cumsum(logs, dtype=np.float64)])
            total[here], size[here] = -(sums[bounds[1:]] - sums[bounds[:-1]]), np.diff(bounds)
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(ends, dtype=np.int32)), pa.StructArray.from_arrays(
            [pa.array(np.concatenate(column)) for column in zip(*rare, strict=True)], ["run", "below", "n"]))
        return pa.StructArray.from_arrays([pa.array(total), pa.array(size), lists], ["total", "size", "rare"])


class Model:
    """A trained model: what all workers hold and, unless that is all, the tables of the rest."""

    def __init__(self, shared: Broadcast, rest: tuple[DataFrame, DataFrame, DataFrame] | None):
        self._shared, self.rest = shared, rest

    def surprise(self, text: F.Column) -> F.Column:
        """``total`` surprise of a text and its ``size``, still without its ``rare`` runs."""
        shared = self._shared

        def surprise(texts: pa.Array) -> pa.Array:
            return shared.value.surprise(texts)

        return F.arrow_udf(surprise, "total double, size bigint, rare array<struct<run: bigint, below: float, n: bigint>>")(text)

    def complete(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the surprise of rare runs added to their column ``_found``, which ``surprise`` made."""
        if self.rest is None:
            return rows
        runs, contexts, shorter = self.rest
        rows = save(rows.withColumn("_row", F.monotonically_increasing_id()), "surprises")
        rare = rows.select("_row", F.explode("_found.rare").alias("r")).select("_row", "r.*")
        logs = (rare.groupBy("run").agg(F.first("below").alias("below"))
                .withColumns({"context": F.shiftright("run", 8), "suffix": F.col("run").bitwiseAND((1 << 8 * (ORDER - 1)) - 1)})
                .join(runs.select("run", F.ln("p").alias("own")), "run", "left")
                .join(contexts.select("context", F.ln("rest").alias("rest")), "context", "left")
                .join(shorter.select(F.col("run").alias("suffix"), F.ln("p").alias("shorter")), "suffix", "left")
                .select("run", F.coalesce("own", F.coalesce("rest", F.lit(0.0)) + F.coalesce("shorter", "below")).alias("log")))
        more = rare.join(logs, "run").groupBy("_row").agg(F.sum(-F.col("n") * F.col("log")).alias("_more"))
        return rows.join(more, "_row", "left").withColumn(
            "_found", F.col("_found").withField("total", F.col("_found.total") + F.coalesce("_more", F.lit(0.0)))).drop("_row", "_more")


def train(texts: DataFrame) -> Model:
    """A model of ``texts(text)``."""
    counts = save(texts.mapInArrow(_count_runs, "run bigint, n bigint").groupBy("run").agg(F.sum("n").alias("n")), "run-counts")
    by_order = {ORDER: counts}
    for order in range(ORDER - 1, 0, -1):
        # In lower orders a run counts once for each byte seen before it.
        shorter = F.col("run").bitwiseAND((1 << 8 * order) - 1).alias("run")
        by_order[order] = save(by_order[order + 1].groupBy(shorter).agg(F.count("*").alias("n")), "run-counts")
    lower, runs, rests = None, [], []
    for order in range(1, ORDER + 1):
        lower, contexts = _smoothed(by_order[order], lower, order, LEAST if order == ORDER else 1)
        runs.append(lower)
        rests.append(contexts.where("rest > 0"))
    large = runs[SHORT:] + rests[SHORT + 1:]
    whole = sum(table.count() for table in large) <= IN_PLACE
    held_runs, held_rests = list(runs), list(rests)
    if not whole:
        rarest = lower.agg(F.percentile_approx("n", max(0.0, 1 - IN_PLACE / lower.count()), 10_000)).first()[0]
        held_runs[SHORT:] = [None] * (ORDER - SHORT - 1) + [lower.where(F.col("n") > rarest)]
        held_rests[SHORT + 1:] = [None] * (ORDER - SHORT - 1)

    def logs(table: DataFrame | None, key: str, value: str) -> _Table | None:
        if table is None:
            return None
        rows = table.select(key, value).toArrow()
        return rows[key].to_numpy(), np.log(rows[value].to_numpy())

    held = ByteModel([logs(t, "run", "p") for t in held_runs], [logs(t, "context", "rest") for t in held_rests], whole)
    return Model(texts.sparkSession.sparkContext.broadcast(held), None if whole else (runs[-1], rests[-1], runs[-2]))


class Judge:
    """A trained model with the band of usual surprise, in nats a byte, of each language."""

    def __init__(self, model: Model, bands: dict[str | None, tuple[float, float, float]]):
        self._model, self._bands = model, bands

    def judge(self, docs: DataFrame) -> DataFrame:
        """``docs(text, lang)`` with a column ``verdict``: the ``surprise`` of the text, in nats a byte, whether it is
        ``kept``, and whether it was ``judged``. An empty text surprises no one and is kept. So is every text of a
        language without a band."""
        found = self._model.complete(docs.withColumn("_found", self._model.surprise(F.col("text"))))
        return found.withColumn("verdict", self._verdict(F.col("_found"), F.col("lang"))).drop("_found")

    def column(self, text: F.Column, lang: F.Column) -> F.Column:
        """The verdict as a column, for a model that workers hold whole."""
        if self._model.rest is not None:
            raise ValueError("this model is too large for a column: its rare runs need the joins of judge()")
        return self._verdict(self._model.surprise(text), lang)

    def _verdict(self, found: F.Column, lang: F.Column) -> F.Column:
        # Without Python: a second Python step would need a second worker in every task.
        known = [F.lit(x) for name, band in self._bands.items() if name is not None for x in (name, list(band))]
        band = F.try_element_at(F.create_map(*known), lang) if known else F.lit(None).cast("array<double>")
        if None in self._bands:
            band = F.when(lang.isNull(), F.lit(list(self._bands[None]))).otherwise(band)
        settled = (found["total"] + PRIOR_BYTES * band[1]) / (found["size"] + PRIOR_BYTES)
        return F.struct((found["total"] / F.greatest(found["size"], F.lit(1))).alias("surprise"),
                        F.coalesce((settled >= band[0]) & (settled <= band[2]), F.lit(True)).alias("kept"), band.isNotNull().alias("judged"))


def learn(docs: DataFrame, labels: DataFrame) -> Judge:
    """A judge from ``docs(doc_id, text, lang)`` and the trusted of ``labels(doc_id, quality)``, those
    with quality 1. Without any, every document is kept."""
    held_back = fold("doc_id", HELD_BACK) == 0
    trusted = labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id")
    # Ids are small in files and large in memory, so their size there is no reason to send them all to every worker.
    model = train(docs.select("doc_id", "text").join(trusted.where(~held_back).hint("shuffle_hash"), "doc_id").select("text"))
    # Texts are measured where they lie: moving them to their labels would cost more.
    measured = docs.where(held_back).select("doc_id", "lang", model.surprise(F.col("text")).alias("_found")).join(trusted.where(held_back), "doc_id")
    usual = save(model.complete(measured).select("lang", "_found.total", "_found.size").where("size > 0"), "held-back")
    bands: dict[str | None, tuple[float, float, float]] = {}
    means = usual.groupBy(F.col("lang").alias("its_lang")).agg((F.sum("total") / F.sum("size")).alias("mean"))
    settled = (F.col("total") + PRIOR_BYTES * F.col("mean")) / (F.col("size") + PRIOR_BYTES)
    for r in usual.join(means, F.col("lang").eqNullSafe(F.col("its_lang"))).groupBy("lang").agg(
            F.first("mean").alias("mean"), F.count("*").alias("texts"), F.percentile_approx(settled, [TAIL, 1 - TAIL], 10_000).alias("ends")).collect():
        margin = MARGIN * r.mean / r.texts**0.5
        bands[r.lang] = (r.ends[0] - margin, r.mean, r.ends[1] + margin)
    return Judge(model, bands)


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` with their ``surprise``, whether they are ``kept``, and whether they were ``judged``."""
    docs = read(spark, tables_dir, "documents")
    judge = learn(docs, read(spark, tables_dir, "labels"))
    return judge.judge(docs.select("doc_id", "lang", "text")).select("doc_id", "lang", "verdict.*")
