"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

Merging pairs by rank gives every prefix of a word one encoding, and the encoding of a longer
prefix ends in one particular token. So one token for each prefix is enough: among the vocabulary
entries that end at a position, it is the one that may follow the last token of the prefix before
it. Two tokens may stand side by side when merging their joined text brings back just the two;
that is looked up by pair. An automaton with suffix links reports the entries that end at each
position, and following the stored tokens back from the end of the word gives its ids.

The vocabulary file is that of a tokenizer with word ends: text is composed (NFC) and lower-cased,
white space separates words, and letters, single digits and other signs are words of their own.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.llm.chunk_ids import PieceIds, id_lists, text_groups
from parcelstar.llm.tables import read

_SPACE = regex.compile(r"\p{White_Space}+")
# White space for Python's str.split, but not for the tokenizer.
_SEPARATORS = regex.compile(r"[\x1c-\x1f]")
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_END = "</w>"
_NEVER = float("inf")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary file: bytes that are
    printable in Latin-1 stand for themselves, the others follow from code point 256."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


class PrefixEncoder:
    """Encodes single words with a vocabulary and its ranked merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.vocabulary: dict[str, int] = spec["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._letters = str.maketrans(dict(enumerate(byte_letters())))
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        ids = self.vocabulary
        self._rank = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self._halves: dict[int, tuple[int, int, int]] = {}
        for rank, (a, b) in enumerate(merges):
            self._halves.setdefault(ids[a + b], (ids[a], ids[b], rank))
        self._fits: dict[tuple[int, int], bool] = {}
        self._entries = ahocorasick.Automaton()
        for text, token in ids.items():
            if text not in self.added and self._reachable(token):
                # The last letter of a word is a symbol of its own: shifted, it can't match inside a word.
                ends = text.endswith(_END)
                key = text.removesuffix(_END) if ends else text
                self._entries.add_word(key[:-1] + chr(ord(key[-1]) + 1024) if ends else key, (len(key), token))
        self._entries.make_automaton()

    def _edge(self, token: int, side: int) -> Iterator[tuple[int, float]]:
        """The token's parts at one edge, the whole first, each with the merge that ends it."""
        until = _NEVER
        while True:
            yield token, until
            if token not in self._halves:
                return
            parts = self._halves[token]
            token, until = parts[side], parts[2]

    def _apart(self, left: int, right: int, before: float = _NEVER) -> bool:
        """Whether no merge of rank below ``before`` joins a part of ``left`` with one of ``right``.

        Parts that touch at the border merge if their merge comes before either is merged into
        something larger on its own side. Of equal merges, the leftmost is made first.
        """
        rights = list(self._edge(right, 0))
        for a, a_until in self._edge(left, 1):
            for b, b_until in rights:
                rank = self._rank.get((a, b), _NEVER)
                if rank < before and rank < a_until and rank <= b_until:
                    return False
        return True

    def _reachable(self, token: int) -> bool:
        parts = self._halves.get(token)
        return parts is None or self._apart(*parts[:2], before=parts[2])

    def word(self, word: str) -> bytes:
        """Packed ids of one word, not empty."""
        letters = word.encode("utf-8", "replace").decode("latin-1").translate(self._letters)
        text = letters[:-1] + chr(ord(letters[-1]) + 1024)
        tokens, lengths, fits = [0] * len(text), [0] * len(text), self._fits
        for end, (length, token) in self._entries.iter(text):
            if lengths[end]:
                continue
            start = end - length
            if start >= 0:
                if not lengths[start]:
                    continue
                pair = (tokens[start], token)
                ok = fits.get(pair)
                if ok is None:
                    ok = fits[pair] = self._apart(*pair)
                if not ok:
                    continue
            tokens[end], lengths[end] = token, length
        ids, end = [], len(text) - 1
        while end >= 0:
            ids.append(tokens[end])
            end -= lengths[end]
        return array("I", reversed(ids)).tobytes()

    def words(self, piece: str) -> list[str]:
        """The words of text without white space. Added tokens are words with a mark before them."""
        if piece.isascii() and piece.isalpha():
            return [piece.lower()]
        if any(t in piece for t in self.added):
            parts = regex.split("(" + "|".join(map(regex.escape, self.added)) + ")", piece)
            return [w for p in parts for w in ([" " + p] if p in self.added else self.words(p))]
        if not piece.isascii():
            # Each character is lower-cased by itself: no special form for a sigma at a word's end.
            piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ")
        return _WORD.findall(piece.lower())

    def encode(self, words: list[str]) -> list[bytes]:
        return [array("I", [self.added[w[1:]]]).tobytes() if w[0] == " " else self.word(w) for w in words]


def _pieces(text: str | None) -> list[str]:
    if not text:
        return []
    return [p for p in _SPACE.split(text) if p] if _SEPARATORS.search(text) else text.split()


@cache
def _encoder(path: str) -> tuple[PrefixEncoder, PieceIds]:
    encoder = PrefixEncoder(path)
    words = PieceIds(encoder.encode)
    return encoder, PieceIds(lambda pieces: words.texts([encoder.words(p) for p in pieces]))


@cache
def _token_texts(path: str) -> pa.Array:
    encoder = _encoder(path)[0]
    tokens = {**{i: t for t, i in encoder.vocabulary.items()}, **{i: t for t, i in encoder.added.items()}}
    return pa.array([tokens.get(i, "") for i in range(max(tokens) + 1)])


def encode(text: F.Column, path: str) -> F.Column:
    """Ids of a text column as an array; null and empty texts have none."""
    def ids(texts: pa.Array) -> pa.Array:
        out = []
        for start, end in text_groups(texts):
            out += _encoder(path)[1].texts([_pieces(t) for t in texts[start:end].to_pylist()])
        return id_lists(out)

    return F.arrow_udf(ids, "array<int>")(text)


def decode(ids: F.Column, path: str) -> F.Column:
    """The text of an array of ids: its tokens with a space between them. The vocabulary names no
    decoder, so word ends stay visible."""
    def text(lists: pa.Array) -> pa.Array:
        return pc.binary_join(pa.ListArray.from_arrays(lists.offsets, _token_texts(path).take(lists.values)), " ")

    return F.arrow_udf(text, "string")(ids)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """``docs(doc_id, text)`` → ``doc_id``, ``ids`` and ``decoded``, one row for each input row."""
    return (docs.select("doc_id", encode(F.col("text"), path).alias("ids"))
            .select("doc_id", "ids", decode(F.col("ids"), path).alias("decoded")))


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode all ``documents``; digests of ids and text show whether two runs agree.

    ``tokenizers`` is the folder of ``word_bpe_49k.json`` on every machine, $TOKENIZER_DIR if None.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(read(spark, tables_dir, "documents"), path).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
