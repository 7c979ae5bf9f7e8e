"""Likelihood of texts over all their segmentations into subwords.

A tokenizer's vocabulary gives the pieces, and its scores a first idea of their frequency. The words
of the training documents correct it by expectation maximisation: each pass weighs a word's
segmentations with the last frequencies, and takes the pieces' expected counts as the next. A
word's probability is the sum over every way to write it with pieces, found by a forward
recursion over its bytes in log space. So no text is impossible, and none depends on one cut.
The pieces' marks of a word's begin are kept; single bytes fill in where no piece fits. A word of
the training text is also one edge across the whole lattice, weighted by its own count; each
count gives up a little for the spellings of words never seen.

A text also tells of itself: a word that occurred is likely to occur again. So its words are drawn
from a Dirichlet prior around those probabilities, and each word counts for the ones after it.
This needs no order of words, only how often the text has each.

Beside it stands a plain word model, with one added to every count. Both need the corpus count of
each word of each document. The most frequent words, as many as fit a table of fixed size, are
looked up in place. The others meet their counts in a join, which has no hot key left.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelstar.llm.lookup import Lookup
from parcelstar.llm.tables import fold, read, save
from parcelstar.llm.text_hashes import Words, word_slices

FOLDS, HELD_OUT = 7, 2
FREQUENT_WORDS = 1 << 18
DISCOUNT = 0.75  # taken from every word's count for spellings by pieces
PRIOR = 1000.0  # what the vocabulary's own scores weigh, in pieces
PASSES = 2  # of expectation maximisation
SPREAD = 1000.0  # what the corpus weighs against a text's own words, in words
_GROUP_BYTES = 1 << 22
_CELLS = 1 << 20
_BEGIN = "▁"
_FIRST = np.uint64(0xA5A5A5A5A5A5A5A5)  # sets keys of pieces that begin a word apart


@cache
def _tokenizer(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


class Lattice:
    """Log probabilities of words under a unigram model of pieces."""

    def __init__(self, path: str, counts: np.ndarray):
        """``counts`` by piece id."""
        sp = _tokenizer(path)
        ranks = np.argsort(np.argsort([-sp.get_score(i) for i in range(len(counts))]))
        prior = 1.0 / (ranks + 10.0)
        weights = counts + PRIOR * prior / prior.sum()
        names, values = {}, {}
        self._logs = np.append(np.log(weights / weights.sum()), -np.inf)  # the last stands for no piece
        self._mark, self._bytes = -1, np.full(256, -1, np.int32)
        for i in range(len(counts)):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                self._bytes[int(piece[1:-1], 16)] = i
            elif piece == _BEGIN:
                self._mark = i
            elif not (sp.is_control(i) or sp.is_unknown(i)) and _BEGIN not in piece[1:] and piece.lower().split() == [piece]:
                (names if piece[0] == _BEGIN else values)[piece.removeprefix(_BEGIN)] = i
        self._longest = max(len(p.encode()) for p in [*names, *values])
        keys, found = [], []
        for pieces, tag in ((names, _FIRST), (values, np.uint64(0))):
            words = next(word_slices(pa.array(list(pieces), pa.string())))
            keys.append(words.hashes ^ tag)
            found.append(np.array(list(pieces.values()), np.int32))
        self._pieces = Lookup(np.concatenate(keys), np.concatenate(found))

    def _parts(self, sizes: np.ndarray) -> Iterator[np.ndarray]:
        """Words of these sizes from long to short, as many at a time as fit a table."""
        order, at = np.argsort(-sizes, kind="stable"), 0
        while at < len(order):
            part = order[at:at + max(1, _CELLS // int(sizes[order[at]] + 1))]
            yield part
            at += len(part)

    def words(self, words: Words, which: np.ndarray) -> np.ndarray:
        """Natural-log probability of the words numbered ``which``."""
        starts, sizes = words.starts[which], words.ends[which] - words.starts[which]
        out = np.empty(len(which))
        for part in self._parts(sizes):
            out[part] = self._forward(words, starts[part], sizes[part])[sizes[part], np.arange(len(part))]
        return out

    def expected_counts(self, words: Words) -> np.ndarray:
        """How often each piece occurs in ``words``, over all segmentations by their probability."""
        counts, all_sizes = np.zeros(len(self._logs)), words.ends - words.starts
        for part in self._parts(all_sizes):
            sizes, edges = all_sizes[part], []
            upto = self._forward(words, words.starts[part], sizes, edges)
            onward = np.full_like(upto, -np.inf)  # from each byte to the word's end, over the word's probability
            onward[sizes, np.arange(len(part))] = -upto[sizes, np.arange(len(part))]
            pieces, shares = [], []
            for start, end, at, piece in reversed(edges):
                ways = onward[end, at] + self._logs[piece]
                if start is None:
                    shares.append(np.exp(ways))
                else:
                    shares.append(np.exp(upto[start, at] + ways))
                    onward[start, at] = np.logaddexp(onward[start, at], ways)
                pieces.append(piece)
            counts += np.bincount(np.concatenate(pieces), np.concatenate(shares), minlength=len(counts))
            counts[self._mark] += np.exp(upto[0] + onward[0]).sum()
        return counts[:-1]

    def _forward(self, words: Words, starts: np.ndarray, sizes: np.ndarray, edges: list | None = None) -> np.ndarray:
        """For words from long to short: the log sum over all ways to reach each byte.

        ``edges`` gets the pieces used: first byte (None for one that begins a word), end, words, pieces.
        """
        upto = np.full((int(sizes[0]) + 1, len(sizes)), -np.inf)
        upto[0] = self._logs[self._mark]
        for end in range(1, len(upto)):
            n = int(np.searchsorted(-sizes, -end, side="right"))
            stop, total = starts[:n] + end, upto[end, :n]

            def reach(start: int | None, found: np.ndarray, end=end, total=total) -> None:
                at = np.flatnonzero(found >= 0)
                piece = found[at]
                ways = self._logs[piece] + (0.0 if start is None else upto[start, at])
                total[at] = np.logaddexp(total[at], ways)
                if edges is not None and len(at):
                    edges.append((start, end, at, piece))

            reach(end - 1, self._bytes[words.lower(stop - 1)])
            for size in range(1, min(end, self._longest) + 1):
                hashes = words.span_hashes(stop - size, stop)
                reach(end - size, self._pieces.get(hashes, -1))
                if size == end:
                    reach(None, self._pieces.get(hashes ^ _FIRST, -1))
        return upto


_log_gamma = np.frompyfunc(math.lgamma, 1, 1)


def _repeated(logs: np.ndarray, times: np.ndarray) -> np.ndarray:
    """The log of ``x (x + 1) ... (x + times - 1)`` for ``x = exp(logs)``, which may be too small for a float."""
    out, more = logs * (times > 0), np.flatnonzero(times > 1)
    x = np.exp(logs[more])
    out[more] += (_log_gamma(x + times[more]) - _log_gamma(x + 1.0)).astype(np.float64)
    return out


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in word_slices(batch["text"], _GROUP_BYTES):
            _, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
            text = words.lower(slice(None)).tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.hashes[first].view(np.int64)),
                 pa.array([text[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist(), strict=True)], pa.binary()),
                 pa.array(n)], ["hash", "word", "n"])


def _count_pieces(lattice: Broadcast[Lattice]):
    """Pieces of distinct words, each counted once: spelling matters for words not seen before."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = sum(lattice.value.expected_counts(words) for words in word_slices(batch["word"].cast(pa.string())))
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["total"])
    return pieces


def score(docs: DataFrame, training: F.Column, tokenizer: str) -> DataFrame:
    """``docs(doc_id, text)`` → ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``
    and ``score``, log10 probabilities. The rows where ``training`` holds teach both models.

    Tokens are the words and an end. A null text is empty, so its only token is the end.
    """
    docs = docs.select("doc_id", "text", training.alias("training"))
    n_docs = docs.where("training").count()
    counts = save(docs.where("training").select("text").mapInArrow(_count_words, "hash bigint, word binary, n bigint")
                  .groupBy("hash", "word").agg(F.sum("n").alias("n")), "word-counts")
    words, tokens = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    tokens, kinds = tokens + n_docs, words + (n_docs > 0)

    sizes = counts.groupBy("n").agg(F.count("*").alias("words")).select(
        "n", F.sum("words").over(Window.orderBy(F.col("n").desc())).alias("upto"))  # a row for each count that occurs
    least = sizes.where(F.col("upto") <= FREQUENT_WORDS).agg(F.min("n")).first()[0] or tokens + 1
    frequent = counts.where(F.col("n") >= least).select("hash", "n").toArrow()
    context, pieces = docs.sparkSession.sparkContext, np.zeros(_tokenizer(tokenizer).get_piece_size())
    for _ in range(PASSES if words else 0):
        parts = counts.select("word").mapInArrow(_count_pieces(context.broadcast(Lattice(tokenizer, pieces))), "total array<double>")
        by_piece = parts.select(F.posexplode("total").alias("piece", "n")).groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
        pieces[by_piece["piece"].to_numpy()] = by_piece["n"].to_numpy()
    shared = context.broadcast((
        Lattice(tokenizer, pieces), Lookup(frequent["hash"].to_numpy().view(np.uint64), frequent["n"].to_numpy())))

    # Without training text, spelling is all there is.
    spelt = min(1.0, DISCOUNT * kinds / tokens) if tokens else 1.0
    end = np.log((n_docs - DISCOUNT) / tokens) if n_docs else 0.0
    going_on = np.log1p(-np.exp(end)) if tokens > n_docs > 0 else 0.0
    weight = np.log(SPREAD) - going_on  # of the corpus, among words alone

    def scores(texts: pa.Array) -> pa.Array:
        lattice, frequent_words = shared.value
        out = []
        for group in word_slices(texts, _GROUP_BYTES):
            distinct, first, which = np.unique(group.hashes, return_index=True, return_inverse=True)
            n = frequent_words.get(distinct, 0)
            logs = lattice.words(group, first) + np.log(spelt)
            whole = np.log(np.maximum(n - DISCOUNT, 1e-300) / max(tokens, 1))
            likely = np.where(n > 0, np.logaddexp(logs, whole), logs)
            sizes = np.diff(group.bounds)
            owners, kinds_here = np.repeat(np.arange(len(sizes)), sizes), max(1, len(distinct))
            pairs, times = np.unique(owners * kinds_here + which, return_counts=True)
            owner, word = np.divmod(pairs, kinds_here)
            by_text = lambda x, owner=owner, sizes=sizes: np.bincount(owner, x, minlength=len(sizes))
            score = by_text(_repeated(weight + likely[word], times)) - _repeated(np.full(len(sizes), np.log(SPREAD)), sizes) + sizes * going_on
            rare = np.flatnonzero(n[word] == 0)
            bounds = np.searchsorted(owner[rare], np.arange(len(sizes) + 1))
            out.append(pa.StructArray.from_arrays(
                [pa.array(sizes), pa.array(score + end), pa.array(by_text(times * np.log10(n[word] + 1.0))),
                 pa.array(by_text(times * (n[word] > 0)).astype(np.int64)),
                 pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.StructArray.from_arrays(
                     [pa.array(distinct[word[rare]].view(np.int64)), pa.array(logs[word[rare]]), pa.array(times[rare])],
                     ["hash", "spelt", "times"]))],
                ["words", "score", "base", "known", "rare"]))
        return pa.concat_arrays(out)

    kind = "struct<words: bigint, score: double, base: double, known: bigint, rare: array<struct<hash: bigint, spelt: double, times: bigint>>>"
    found = save(docs.select("doc_id", F.arrow_udf(scores, kind)("text").alias("s"))
                 .select(F.monotonically_increasing_id().alias("row"), "doc_id", "s.*"), "scores")
    both = F.log(F.exp("spelt") + (F.col("n") - DISCOUNT) / max(tokens, 1))
    grown = lambda log_p, before: before + F.exp(F.lit(float(weight)) + log_p)
    later = F.when(F.col("times") > 1, F.aggregate(F.sequence(F.lit(1).cast("bigint"), F.col("times") - 1), F.lit(0.0),
                                                   lambda total, before: total + F.log(grown(both, before) / grown(F.col("spelt"), before)))).otherwise(0.0)
    rare = (found.select("row", F.explode("rare").alias("r")).select("row", "r.*")
            .join(counts.where(F.col("n") < least).select("hash", "n"), "hash")
            .groupBy("row").agg(F.sum(F.col("times") * F.log10(F.col("n") + 1.0)).alias("rare_base"), F.sum("times").alias("rare_known"),
                                F.sum(both - F.col("spelt") + later).alias("rare_score")))
    n_tokens = F.col("words") + 1
    base = F.col("base") + F.coalesce("rare_base", F.lit(0.0)) + F.log10(F.lit(n_docs + 1.0)) - n_tokens * F.log10(F.lit(float(tokens + kinds + 1)))
    return found.drop("rare").join(rare, "row", "left").select(
        "doc_id", n_tokens.alias("n_tokens"), (F.col("known") + F.coalesce("rare_known", F.lit(0)) + int(n_docs > 0)).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"), base.alias("base_score"),
        ((F.col("score") + F.coalesce("rare_score", F.lit(0.0))) / np.log(10)).alias("score"))


def scored_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Log10 probabilities of all ``documents``; a seventh, by crc32 of the id, is never learnt from.

    ``tokenizers`` is the folder of ``piece_bpe_32k.model`` on every machine, $TOKENIZER_DIR if None.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    held_out = fold("doc_id", FOLDS) == HELD_OUT
    return score(read(spark, tables_dir, "documents"), ~held_out, path).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                                                               "train_tokens", "base_score", "score")
