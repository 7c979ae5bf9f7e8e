"""Token alignment against a plain alignment of whole texts."""

import hashlib
import json
import os
import random
from collections import Counter, defaultdict

from parcelstar.llm import token_alignment
from parcelstar.llm.bpe import byte_letters

# Made-up texts with what the tokenizers treat specially.
TEXTS = ["It's a word. And  another  one\n then", "naïve 漢字 🦜🦜 é", " lead", "trail ", "  ", " ", "", None, "▁ not a space", "<|endoftext|> <s>x</s>",
         "a\tb\r\n\nc", "x" * 300, "It's a word.", "🦜", "don't don't don't", "\x00 nul", "ﬁ ½ Å"]


def _plain(texts, folder):
    """Every column of the job by encoding whole texts and comparing decoded bytes."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    path = os.path.join(folder, "byte_bpe_50k.json")
    a, b = Tokenizer.from_file(path), SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    a.encode_special_tokens = True
    letters = {c: i for i, c in enumerate(byte_letters())}
    names = {i: t for t, i in json.load(open(path, encoding="utf-8"))["model"]["vocab"].items()}
    docs, holders = [], Counter()
    for text in texts:
        a_ids = a.encode(" " + text, add_special_tokens=False).ids if text else []
        b_ids = b.encode(text) if text else []
        a_parts = [bytes(letters[c] for c in names[i]) for i in a_ids]
        b_parts = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if not text or not b"".join(a_parts) == b"".join(b_parts) == (" " + text).encode():
            docs.append(([], [], []))
            continue
        groups, left, right, at_a, at_b = [], [], [], 0, 0
        b_left = list(zip(b_ids, b_parts, strict=True))
        for i, part in zip(a_ids, a_parts, strict=True):
            left.append(i)
            at_a += len(part)
            while at_b < at_a:
                j, other = b_left.pop(0)
                right.append(j)
                at_b += len(other)
            if at_a == at_b:
                groups.append((left, right))
                left, right = [], []
        links = [(x, y) for xs, ys in groups for x in xs for y in ys]
        holders.update(set(links))
        docs.append((groups, links, (len(a_ids), len(b_ids))))
    most = defaultdict(int)
    for (x, _), n in holders.items():
        most[x] = max(most[x], n)
    return [(*(sizes or (0, 0)), len(groups), len(links), sum(holders[p] == most[p[0]] for p in links), sum(holders[p] for p in links),
             hashlib.sha256(";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups).encode()).hexdigest() if groups else "")
            for groups, links, sizes in docs]


def test_alignment_equals_whole_texts(spark, tmp_path, monkeypatch):
    rng = random.Random(2)
    signs = ["a", "th", "é", "9", "'s", ".", " ", " ", "  ", "\n", "🙂", "漢", "▁", "ing"]
    texts = TEXTS + ["".join(rng.choices(signs, k=rng.randint(1, 40))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, links string").repartition(3)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    want = _plain(texts, os.environ["TOKENIZER_DIR"])
    score = token_alignment.link_scores
    for most in (10**6, 0):  # the dictionary broadcast, and joined by shuffling
        monkeypatch.setattr(token_alignment, "link_scores", lambda rows, counts, most=most: score(rows, counts, most))
        got = {r.doc_id: tuple(r)[1:] for r in token_alignment.aligned_documents(spark, str(tmp_path)).collect()}
        assert [(texts[i], got[i], want[i]) for i in range(len(texts)) if got[i] != want[i]] == []


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert token_alignment.aligned_documents(spark, str(tmp_path)).collect() == []
