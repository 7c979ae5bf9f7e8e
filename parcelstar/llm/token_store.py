"""A corpus as files of packed token ids, in document order.

Documents are range-partitioned by id, so each task writes one stretch of the corpus. Its rows are
segments: the ids of some consecutive documents in the packed form of ``id_codec``, with the
documents' lengths. Segments lie in Parquet files, which Spark writes to any store and commits as
a whole, also when tasks are repeated. A segment knows its place within its task's stretch, and one
small sum over stretches turns that into a place in the corpus.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelstar.llm.chunk_ids import text_groups
from parcelstar.llm.id_codec import pack, unpack
from parcelstar.llm.pre_tokens import byte_level_starts, pretoken_hashes, stretches
from parcelstar.llm.tables import read
from parcelstar.session import scratch_path

END_ID = 0
_SEGMENT = "stretch int, first_id bigint, doc_ids array<bigint>, lengths array<int>, packed binary"
MAX_CACHED = 1_000_000  # pre-tokens that a worker remembers, some 30 bytes each


class TextEncoder:
    """Ids of whole texts by a byte-level vocabulary of the tokenizers library.

    The ids of all pre-tokens met so far lie in one array, and their hashes tell where. When there are
    too many, the worker starts over.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self._keys, self._starts, self._sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self._ids = np.zeros(0, "<u4")

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        # Encodings are large, so only some exist at a time.
        return [np.array(e.ids, dtype="<u4") for i in range(0, len(texts), 2000)
                for e in self._tokenizer.encode_batch_fast(texts[i:i + 2000], add_special_tokens=False)]

    def _stretch(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of consecutive pre-tokens, and how many each has."""
        if len(self._keys) > MAX_CACHED:
            self._forget()
        ends = np.append(starts[1:], len(data))
        hashes = pretoken_hashes(data, starts, ends)
        # Long pre-tokens have no hash. Even numbers stand for them here, as hashes are odd.
        hashes = np.where(hashes == 0, np.arange(len(starts), dtype=np.uint64) << np.uint64(1), hashes)
        keys, some, where = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self._keys, keys), max(len(self._keys) - 1, 0))
        known = self._keys[at] == keys if len(self._keys) else np.zeros(len(keys), bool)
        begin, size = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int32)
        begin[known], size[known] = self._starts[at[known]], self._sizes[at[known]]
        new = np.flatnonzero(~known)
        if len(new):
            made = self._encode([data[starts[i]:ends[i]].tobytes().decode() for i in some[new]])
            size[new] = [len(x) for x in made]
            begin[new] = len(self._ids) + np.cumsum(size[new]) - size[new]
            self._ids = np.concatenate([self._ids, *made])
            kept = new[keys[new] % np.uint64(2) == 1]
            place = np.searchsorted(self._keys, keys[kept])
            self._keys, self._starts, self._sizes = (np.insert(old, place, add[kept]) for old, add in (
                (self._keys, keys), (self._starts, begin), (self._sizes, size)))
        sizes = size[where]
        first = np.cumsum(sizes) - sizes
        return self._ids[np.repeat(begin[where] - first, sizes) + np.arange(sizes.sum())], sizes

    def texts(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; null and empty texts have none."""
        texts = texts.fill_null("")
        parts: list[list[np.ndarray]] = [[] for _ in range(len(texts))]
        whole = np.zeros(len(texts), dtype=bool)
        for mark in self._special:
            whole |= np.asarray(pc.match_substring(texts, mark))
        for row, data, bounds in stretches(texts):
            starts, unknown = byte_level_starts(data, bounds)
            whole[row + unknown] = True
            ids, sizes = self._stretch(data, starts)
            cuts = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, bounds)].tolist()
            for i, (a, b) in enumerate(pairwise(cuts), row):
                parts[i].append(ids[a:b])
        for i in np.flatnonzero(whole).tolist():
            parts[i] = self._encode([texts[i].as_py()])
        return [np.concatenate(p) if len(p) > 1 else p[0] if p else np.zeros(0, "<u4") for p in parts]


@cache
def _encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


def write_tokens(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encode ``docs(doc_id, text)`` and write the ids to the folder ``path``.

    ``END_ID`` ends each document; a null text is empty. Rows that share an id follow each other in
    the order of their texts.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch, at, end = TaskContext.get().partitionId(), 0, np.array([END_ID], dtype="<u4")
        for batch in batches:
            for a, b in text_groups(batch["text"]):
                ids = [part for x in _encoder(tokenizer).texts(batch["text"][a:b]) for part in (x, end)]
                lengths = [len(x) + 1 for x in ids[::2]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([stretch], pa.int32()), pa.array([at], pa.int64()),
                     pa.array([batch["doc_id"][a:b].to_pylist()], pa.list_(pa.int64())),
                     pa.array([lengths], pa.list_(pa.int32())),
                     pa.array([pack(np.concatenate(ids))], pa.binary())],
                    ["stretch", "first_id", "doc_ids", "lengths", "packed"])
                at += sum(lengths)

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange(n, "doc_id")
     .sortWithinPartitions("doc_id", "text").mapInArrow(segments, _SEGMENT).write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a written folder: ``doc_id``, ``start`` (ids before it in the corpus),
    ``ids``, and ``crc32``, the unsigned checksum of the ids as little-endian unsigned 32-bit integers."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                lengths = np.asarray(batch["lengths"][i].values)
                ends = np.cumsum(lengths)
                ids = unpack(batch["packed"][i].as_py()).astype("<u4")
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends - lengths, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_ids"][i].values, pa.array(batch["start"][i].as_py() + ends - lengths),
                     pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)),
                                              pa.array(ids.view(np.int32))), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "ids", "crc32"])

    segments = spark.read.schema(_SEGMENT).parquet(path)
    before = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = (segments.groupBy("stretch").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda n, x: n + x)).alias("n"))
                 .select("stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    return (segments.join(F.broadcast(stretches), "stretch")  # a row for each task that wrote
            .select("doc_ids", "lengths", "packed", (F.col("before") + F.col("first_id")).alias("start"))
            .mapInArrow(documents, "doc_id bigint, start bigint, ids array<int>, crc32 bigint"))


def stored_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all ``documents`` as token ids, read the files back and report each document's place.

    ``tokenizers`` is the folder of ``byte_bpe_50k.json`` on every machine, $TOKENIZER_DIR if None.
    """
    path = scratch_path(spark, "token-ids")
    write_tokens(read(spark, tables_dir, "documents"), path,
                 os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_tokens(spark, path).select("doc_id", "start", F.size("ids").cast("bigint").alias("n_tokens"),
                                           F.col("crc32").alias("ids_crc32"))
