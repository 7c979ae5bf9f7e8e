"""Token counts against the tokenizer libraries on whole texts."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from parcelstar.llm import pre_tokens, token_counts
from parcelstar.llm.lookup import Lookup

# Made-up texts with what a tokenizer treats specially.
ODD = ["", " ", "   ", "a", " a", "a  b", "a \n b", "it's we've I'll 'sx 's's '", "x 's", "don'TS '' 're're", "\n's\t'd", "a<|endoftext|>b",
       "<|endoftext|>", "12a3 4.5", "naïve 漢字 🦜🦜", "  x", "▁ a▁", "é", "x" * 5000, "퟿\U000323b0 z", " \r\n ", "<s> </s>", None]
SIGNS = ["a", "s", "ll", "re", "é", "9", "'", ".", " ", "  ", "\n", "\t", " ", "🙂", "漢", "́", "\x1c", "\x85"]


def _library_counts(name, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor
        pieces = SentencePieceProcessor(model_file=path)
        return [len(pieces.encode(t or "", return_type=int)) for t in texts]
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model", "word_bpe_49k.json"])
def test_counts_equal_the_library(name, monkeypatch):
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choices(SIGNS, k=rng.randint(1, 30))) for _ in range(3000)]
    texts.append(" ".join("".join(rng.choices(SIGNS[:6], k=4)) for _ in range(3000)))
    monkeypatch.setattr(pre_tokens, "STRETCH", 1000)
    library = token_counts.token_library(os.path.join(os.environ["TOKENIZER_DIR"], name))
    empty = Lookup(np.zeros(0, np.uint64), np.zeros(0, np.int32))
    want = _library_counts(name, texts)
    for _ in range(2):  # the second time from the worker's cache
        got = token_counts.token_counts(pa.array(texts), library, empty).tolist()
        assert [(t, a, b) for t, a, b in zip(texts, got, want, strict=True) if a != b] == []


def test_document_counts(spark):
    rows = [(i, t, "x") for i, t in enumerate(ODD * 3)] + [(None, "a b", None), (1, " ", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    got = token_counts.count_documents(docs, path, limit=5).collect()
    wanted = _library_counts("byte_bpe_50k.json", [t for _, t, _ in rows])
    want = [(i, len((t or "").encode()), n, n > 5) for (i, t, _), n in zip(rows, wanted, strict=True)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert token_counts.count_documents(docs.limit(0), path, limit=5).collect() == []
