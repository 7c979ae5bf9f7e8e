"""Token counts of whole texts, without making the tokens.

A tokenizer cuts a text into pre-tokens and encodes each by itself, so a text's count is the sum of
its pre-tokens' counts. Those are looked up in two tiers, both on the mapping side. A compact hash
table of the most frequent pre-tokens is broadcast; it answers whole arrays at a time. What it lacks
goes to a cache that each Python worker keeps, and only pre-tokens new to that worker are encoded.
No pre-token is ever shuffled. Which pre-tokens the table holds decides speed alone: any table, also
an empty one, gives the same counts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.llm.lookup import Lookup
from parcelstar.llm.pre_tokens import byte_level_starts, pretoken_hashes, space_starts, stretches
from parcelstar.llm.tables import bounded_sample, read

FREQUENT = 1 << 16  # pre-tokens in the broadcast table, 24 bytes each
SAMPLE_DOCS = 4_000  # documents that it is taken from
SAMPLE_BYTES = 1 << 16  # longest of them
MAX_CACHED = 2_000_000  # pre-tokens that a worker remembers, 12 bytes each


class CountCache:
    """Token counts by the hash of the pre-token, up to ``size`` of them."""

    def __init__(self, size: int = MAX_CACHED):
        self._keys, self._counts, self._size = np.zeros(0, np.uint64), np.zeros(0, np.int32), size

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Counts of sorted ``keys``, 0 for those not met before."""
        if not len(self._keys):
            return np.zeros(len(keys), np.int32)
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._counts[at], 0)

    def put(self, keys: np.ndarray, counts: np.ndarray) -> None:
        room = self._size - len(self._keys)
        at = np.searchsorted(self._keys, keys[:room])
        self._keys, self._counts = np.insert(self._keys, at, keys[:room]), np.insert(self._counts, at, counts[:room])


@dataclass
class TokenLibrary:
    """A tokenizer library with one vocabulary file.

    ``count`` gives the tokens of separate texts, ``starts`` finds pre-tokens (None: every text is
    one), a text that holds one of ``special`` is counted whole, ``lead`` is put before each text,
    ``known`` is the worker's cache.
    """

    count: Callable[[list[str]], list[int]]
    starts: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]] | None
    special: list[str] = field(default_factory=list)
    lead: str = ""
    known: CountCache = field(default_factory=CountCache)


@cache
def token_library(path: str) -> TokenLibrary:
    """``path`` ends in ``.json`` for the tokenizers library, in ``.model`` for sentencepiece."""
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=path)
        names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
        # Words are independent if no entry goes on after a space and every space counts.
        apart = not any("▁" in n.lstrip("▁") for n in names) and \
            "".join(pieces.encode("  a  ", return_type=str)) == "▁" * 3 + "a" + "▁" * 2

        def lengths(texts: list[str]) -> list[int]:
            # The library puts a space before every text but an empty one.
            return [len(ids) or 1 for ids in pieces.encode([t[1:] for t in texts], return_type=int, num_threads=1)]

        return TokenLibrary(lengths, space_starts if apart else None, lead=" ")

    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    spec = json.loads(tokenizer.to_str())
    cutter = spec["pre_tokenizer"] or {}
    apart = spec["normalizer"] is None and cutter.get("type") == "ByteLevel" \
        and cutter["use_regex"] and not cutter["add_prefix_space"]
    return TokenLibrary(lambda texts: [len(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)],
                        byte_level_starts if apart else None,
                        [t.content for t in tokenizer.get_added_tokens_decoder().values()])


def _lengths(library: TokenLibrary, table: Lookup, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    ends = np.append(starts[1:], len(data))
    hashes = pretoken_hashes(data, starts, ends)
    out = table.get(hashes, 0).astype(np.int64)
    long = np.flatnonzero(hashes == 0)
    out[long] = library.count([data[starts[i]:ends[i]].tobytes().decode() for i in long]) if len(long) else 0
    left = np.flatnonzero(out == 0)
    keys, some, where = np.unique(hashes[left], return_index=True, return_inverse=True)
    found = library.known.get(keys)
    new = np.flatnonzero(found == 0)
    if len(new):
        found[new] = library.count([data[starts[i]:ends[i]].tobytes().decode() for i in left[some[new]]])
        library.known.put(keys[new], found[new])
    out[left] = found[where]
    return out


def token_counts(texts: pa.Array, library: TokenLibrary, table: Lookup) -> np.ndarray:
    """Tokens of each text; null and empty texts have none."""
    texts = texts.fill_null("")
    out = np.zeros(len(texts), dtype=np.int64)
    whole = np.zeros(len(texts), dtype=bool)
    for mark in library.special:
        whole |= np.asarray(pc.match_substring(texts, mark))
    filled = np.asarray(pc.greater(pc.binary_length(texts), 0))
    if library.starts is None:
        whole = filled
    else:
        led = pc.if_else(filled, pc.binary_join_element_wise(library.lead, texts, ""), "") if library.lead else texts
        for row, data, bounds in stretches(led):
            starts, unknown = library.starts(data, bounds)
            whole[row + unknown] = True
            sums = np.concatenate([[0], np.cumsum(_lengths(library, table, data, starts))])
            out[row:row + len(bounds) - 1] += np.diff(sums[np.searchsorted(starts, bounds)])
    for i in np.flatnonzero(whole):
        out[i] = library.count([library.lead + texts[int(i)].as_py()])[0]
    return out


def frequent_lengths(docs: DataFrame, path: str, entries: int = FREQUENT, sample_docs: int = SAMPLE_DOCS) -> Broadcast:
    """The token counts of the ``entries`` most frequent pre-tokens in a sample of ``docs``."""
    def most_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library, seen, texts, counts = token_library(path), np.zeros(0, np.uint64), [], np.zeros(0, np.int64)
        for batch in batches:
            for _, data, bounds in stretches(batch["text"]):
                starts, _ = library.starts(data, bounds)
                ends = np.append(starts[1:], len(data))
                hashes, first, n = np.unique(pretoken_hashes(data, starts, ends), return_index=True, return_counts=True)
                texts += [data[starts[i]:ends[i]].tobytes() for i in first]
                seen, at, where = np.unique(np.concatenate([seen, hashes]), return_index=True, return_inverse=True)
                texts = [texts[i] for i in at]
                counts = np.bincount(where, weights=np.concatenate([counts, n])).astype(np.int64)
        top = [i for i in np.argsort(-counts, kind="stable")[:entries] if seen[i]]
        lengths = library.count([texts[i].decode() for i in top]) if top else []
        yield pa.RecordBatch.from_arrays([pa.array(seen[top].view(np.int64)), pa.array(lengths, pa.int32())], ["key", "n"])

    keys, lengths = np.zeros(0, np.int64), np.zeros(0, np.int32)
    if token_library(path).starts is not None:
        # Ids alone settle which documents are taken, so only those texts move.
        place = F.xxhash64("doc_id")
        last = bounded_sample(docs.select("doc_id"), "doc_id", sample_docs).agg(F.max(place)).first()[0]
        texts = docs.where((place <= last) & F.octet_length("text").between(1, SAMPLE_BYTES)).select("text").limit(sample_docs)
        rows = texts.mapInArrow(most_frequent, "key bigint, n int").toArrow()
        keys, lengths = rows["key"].to_numpy(), rows["n"].to_numpy()
    return docs.sparkSession.sparkContext.broadcast(Lookup(keys.view(np.uint64), lengths))


def count_tokens(text: F.Column, path: str, frequent: Broadcast) -> F.Column:
    """Tokens of a text column by the vocabulary file ``path``, without begin, end or added tokens.

    Special strings inside a text are handled as the library does by default.
    """
    def counts(texts: pa.Array) -> pa.Array:
        return pa.array(token_counts(texts, token_library(path), frequent.value))

    return F.arrow_udf(counts, "bigint")(text)


def count_documents(docs: DataFrame, path: str, limit: int) -> DataFrame:
    """``docs(doc_id, text)`` → ``doc_id``, ``n_bytes`` of UTF-8, ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens), one row for each input row, repeated ones and null ids included. A
    null text is empty: no bytes, no tokens. Other columns are ignored."""
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                          count_tokens(F.col("text"), path, frequent_lengths(docs, path)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def counted_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all ``documents``, and which exceed a context of 1,024 tokens.

    ``tokenizers`` is the folder of ``byte_bpe_50k.json`` on every machine, $TOKENIZER_DIR if None.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_documents(read(spark, tables_dir, "documents"), path, limit=1024)
