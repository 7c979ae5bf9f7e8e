"""Which tokens of two vocabularies stand for the same text.

Both tokenizers encode each text. Where a token of one ends together with a token of the other, the
text is cut, so that between two cuts lies a group of tokens from each side that spell the same
bytes. The cuts come from the spans that the libraries report. Those are coarse: tokens that share
a character, or spell it byte by byte, report all of it or none, and there the tokens' own bytes tell
where each one ends. Tokens of one group are linked, and links are counted over the corpus by the
documents that hold them, which makes a dictionary between the vocabularies.

Neither tokenizer joins a word to the space after it, so words are aligned one by one, and each
Python worker remembers those it has met.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelstar.llm.bpe import byte_letters
from parcelstar.llm.chunk_ids import text_groups
from parcelstar.llm.tables import read, save

BATCH = 4_000  # new words encoded at a time
MAX_WORDS = 400_000  # words that a worker remembers, some 300 bytes each
MAX_LENGTH = 40  # longer ones seldom return
BROADCAST_LINKS = 2_000_000  # a larger dictionary is joined by shuffling, not sent to every executor

_WORD_START = re.compile(r"(?<! ) (?=\S)")
_WIDE_SPACE = re.compile(r" (?:\s|$)")
_ALIGNED = "doc_id bigint, row bigint, n_a bigint, n_b bigint, groups string, links array<bigint>, times array<int>"
_NO_TOKENS = (0, 0, b"", b"")


def byte_ends(spans: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where tokens end, in bytes, from ``spans`` (start, end) and the lengths of the tokens' own bytes.

    A span as long as its token is taken as it is. Other tokens cover part of a character; from the
    last clean end before them, their own bytes are counted on."""
    clean = spans[:, 1] - spans[:, 0] == sizes
    last = np.maximum.accumulate(np.where(clean, np.arange(len(sizes)), -1))
    counted = np.cumsum(sizes)
    before = np.where(last >= 0, spans[last, 1] - counted[last], 0)
    return before + counted


class Aligner:
    """Aligns a byte-level vocabulary of the tokenizers library (A) with one of sentencepiece (B)."""

    def __init__(self, path_a: str, path_b: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._a, self._b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        values = {letter: i for i, letter in enumerate(byte_letters())}
        with open(path_a, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        a_bytes = {i: bytes(values[c] for c in token) for token, i in vocabulary.items() if all(c in values for c in token)}
        names = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        b_bytes = [bytes([int(n[3:5], 16)]) if self._b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        # Special tokens of A never come up, so they have no bytes.
        self._bytes = [a_bytes.get(i, b"") for i in range(max(vocabulary.values()) + 1)], b_bytes
        self._sizes = [np.array([len(x) for x in side]) for side in self._bytes]
        self.by_word = not any("▁" in n.lstrip("▁") for n in names)
        self._known: dict[str, tuple | None] = {}

    def _encode(self, text: str) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and byte spans of both sides. The text begins with a space."""
        a, b = self._a.encode(text, add_special_tokens=False), self._b.encode(text[1:], return_type="proto")
        a_spans = np.array(a.offsets)
        if not text.isascii():
            sizes = (np.frombuffer(text.encode("utf-32-le"), "<u4")[:, None] >= np.array([0, 0x80, 0x800, 0x10000])).sum(axis=1)
            a_spans = np.concatenate([[0], np.cumsum(sizes)])[a_spans]
        # sentencepiece adds the space itself, but not to an empty text.
        b_ids, b_spans = [p.id for p in b.pieces], [(p.begin + 1, p.end + 1) for p in b.pieces]
        if not b_ids:
            b_ids, b_spans = [self._b.piece_to_id("▁")], [(0, 1)]
        b_spans[0] = (0, b_spans[0][1])
        return [(np.array(a.ids), a_spans), (np.array(b_ids), np.array(b_spans))]

    def _entries(self, words: list[str]) -> list[tuple | None]:
        """Token counts, groups as text and packed links of words that may stand in one text."""
        text = "".join(words)
        sides = self._encode(text)
        if any(b"".join(map(own.__getitem__, ids.tolist())) != text.encode() for own, (ids, _) in zip(self._bytes, sides, strict=True)):
            half = len(words) // 2
            return self._entries(words[:half]) + self._entries(words[half:]) if half else [None]
        ids = [ids for ids, _ in sides]
        ends = [byte_ends(spans, sizes[i]) for (i, spans), sizes in zip(sides, self._sizes, strict=True)]
        cuts = np.intersect1d(*ends, assume_unique=True)
        group = [np.searchsorted(cuts, e) for e in ends]
        words_end = np.searchsorted(cuts, np.cumsum([len(w.encode()) for w in words])) + 1  # in groups

        # Groups as text: the tokens of A and B in turn, each with the sign that follows it.
        both = np.concatenate(group)
        order = np.argsort(both, kind="stable")
        signs = np.full(len(both), ",", dtype=object)
        signs[np.searchsorted(group[0], np.arange(len(cuts)), side="right") - 1] = "|"
        last = len(ids[0]) + np.searchsorted(group[1], np.arange(len(cuts)), side="right") - 1
        signs[last] = ";"
        signs[last[words_end - 1]] = "\n"
        pieces = np.array([*map(str, np.concatenate(ids).tolist())], dtype=object) + signs
        texts = "".join(pieces[order]).encode().split(b"\n")

        # Links: repeated ids within a group are counted, not paired one by one.
        (left, n), (right, m) = [np.unique(g << 32 | i, return_counts=True) for g, i in zip(group, ids, strict=True)]
        per_group = np.bincount(right >> 32, minlength=len(cuts))
        repeat = per_group[left >> 32]
        first = np.cumsum(per_group) - per_group
        partner = np.repeat(first[left >> 32] - np.cumsum(repeat) + repeat, repeat) + np.arange(repeat.sum())
        links = np.stack([np.repeat(left << 32, repeat) | right[partner] & 0xFFFFFFFF, np.repeat(n, repeat) * m[partner]], axis=1)
        packed = links.astype("<i8").tobytes()
        links_end = 16 * np.searchsorted(np.repeat(left >> 32, repeat), words_end)
        counts = [np.diff(np.searchsorted(g, words_end), prepend=0).tolist() for g in group]
        starts = [0, *links_end[:-1].tolist()]
        return [(a, b, t, packed[i:j]) for a, b, t, i, j in zip(*counts, texts, starts, links_end.tolist(), strict=False)]

    def texts(self, texts: list[str | None]) -> list[tuple]:
        """Token counts, groups and packed links of whole texts; no tokens where the sides differ."""
        words = [self._words(t) for t in texts]
        new = list(set().union(*words).difference(self._known))
        # A word that ends in a space, or has white space after its first, needs a text of its own.
        alone = [w for w in new if w[-1] == " " or w[1].isspace()]
        joined = list(set(new).difference(alone))
        made: dict[str, tuple | None] = {}
        for group in [joined[i:i + BATCH] for i in range(0, len(joined), BATCH)] + [[w] for w in alone]:
            made.update(zip(group, self._entries(group), strict=True))
        out = []
        for text in words:
            entries = [made[w] if w in made else self._known[w] for w in text]
            if not entries or None in entries:
                out.append(_NO_TOKENS)
            else:
                n_a, n_b, groups, links = zip(*entries, strict=True)
                out.append((sum(n_a), sum(n_b), b";".join(groups), b"".join(links)))
        for word, entry in made.items():
            if len(self._known) >= MAX_WORDS:
                break
            if len(word) <= MAX_LENGTH:
                self._known[word] = entry
        return out

    def _words(self, text: str | None) -> list[str]:
        """The text with a space before it, cut where a space divides words."""
        if not text:
            return []
        if not self.by_word:
            return [" " + text]
        cut = _WORD_START.split if _WIDE_SPACE.search(" " + text) else lambda t: t.split(" ")
        first, *others = cut(" " + text)
        return [first] * (first != "") + [" " + w for w in others]


@cache
def _aligner(path_a: str, path_b: str) -> Aligner:
    return Aligner(path_a, path_b)


def align_texts(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """``docs(doc_id, text)`` → ``doc_id`` and both encodings of its text, without special tokens.

    ``n_a`` and ``n_b`` are the numbers of tokens, ``groups`` is text (``a1,a2|b1;a3|b2,b3``), ``links`` are the
    distinct linked ids (that of A times 2**32, plus that of B) and ``times`` how often each occurs; ``row``
    numbers the input rows. A space goes before every text. Null and empty texts, and those that a
    tokenizer doesn't give back byte by byte, have no tokens. Repeated rows and null ids are rows like
    others; other columns are ignored."""
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_groups(batch["text"]):
                n_a, n_b, groups, packed = zip(*_aligner(path_a, path_b).texts(batch["text"][start:end].to_pylist()), strict=True)
                links, times = [], []
                for pairs in packed:
                    pairs = np.frombuffer(pairs, dtype="<i8").reshape(-1, 2)
                    distinct, where = np.unique(pairs[:, 0], return_inverse=True)
                    links.append(distinct)
                    times.append(np.bincount(where, weights=pairs[:, 1], minlength=len(distinct)).astype(np.int32))
                ends = pa.array(np.cumsum([0, *map(len, links)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][start:end], batch["row"][start:end], pa.array(n_a), pa.array(n_b), pa.array(groups, pa.binary()).cast(pa.string()),
                     pa.ListArray.from_arrays(ends, pa.array(np.concatenate(links))), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(times)))],
                    ["doc_id", "row", "n_a", "n_b", "groups", "links", "times"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.monotonically_increasing_id().alias("row"), "text").mapInArrow(aligned, _ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``aligned(links)`` → ``link``, ``documents`` that hold it, ``best`` if no other link of its A id has
    more. The rows are bounded by the vocabularies, not by the corpus."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("documents"))
    most = F.max("documents").over(Window.partitionBy(F.shiftright("link", 32)))
    return counts.withColumn("best", F.col("documents") == most)


def link_scores(aligned: DataFrame, counts: DataFrame, broadcast_links: int = BROADCAST_LINKS) -> DataFrame:
    """``aligned(row, links, times)`` and its ``link_counts`` → ``row``, ``n_links``, ``n_best`` (links that are
    their A id's best) and ``count_sum`` (documents of each link, summed), for rows with links."""
    links = aligned.select("row", F.explode(F.arrays_zip("links", "times")).alias("l")).select("row", F.col("l.links").alias("link"), "l.times")
    known = F.broadcast(counts) if counts.count() <= broadcast_links else counts
    return (links.join(known, "link").groupBy("row")
            .agg(F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                 F.sum(F.col("times") * F.col("documents")).alias("count_sum")))


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Align two public vocabularies on all ``documents``; a digest stands for the groups.

    ``tokenizers`` is the folder of ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` on every machine,
    $TOKENIZER_DIR if None.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    has_tokens = F.col("groups") != ""
    n_groups = F.when(has_tokens, F.length("groups") - F.length(F.replace("groups", F.lit(";"))) + 1).otherwise(0)
    aligned = align_texts(read(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    rows = save(aligned.select("doc_id", "row", "n_a", "n_b", n_groups.cast("bigint").alias("n_groups"), "links", "times",
                               F.when(has_tokens, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")), "aligned-texts")
    scores = link_scores(rows, save(link_counts(rows), "token-links"))
    sums = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in scores.columns[1:]]
    return rows.join(scores, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", *sums, "groups_sha256")
