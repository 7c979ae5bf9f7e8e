"""The text operators against brute force, exact round trips and held-out labels, on small rows.

All texts are made up for the tests; the insults in them mark toxic documents.
"""

import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from parcelstar.llm import (
    bpe,
    lattice_lm,
    mixing,
    near_dedup,
    preferences,
    quality_lm,
    quality_rules,
    token_store,
    toxicity,
    vector_search,
)
from parcelstar.llm.id_codec import pack, unpack
from parcelstar.llm.text_hashes import word_slices

DOCS = "doc_id bigint, text string, lang string, source string, score string"  # ``score`` clashes on purpose
ODD_TEXTS = [None, "", " \n\t ", "one", "Two  spaces\n\n and\r\ttabs ", "it's 12 o'clock, isn't it? <|endoftext|>", "ΟΔΟΣ é é ﬁ 日本語 🎉🎉",
             "a\x1cb\x85c\xa0d", "x" * 3000, "same text here " * 50, "same text here " * 50]


def _docs(spark, texts, langs=itertools.repeat("en"), sources=itertools.repeat("web")):
    rows = [(i, t, lang, source, "x") for i, (t, lang, source) in enumerate(zip(texts, langs, sources))]
    return spark.createDataFrame(rows, DOCS)


def _prose(seed, n, words="the river runs past old mills and green fields where people walk on quiet days of spring".split()):
    rng = random.Random(seed)
    return [" ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(60)) + "." for _ in range(n)]


def _word_shares(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    rng, texts = random.Random(1), list(ODD_TEXTS)
    for base in _prose(2, 12):
        texts.append(base)
        for _ in range(12):  # each copy changes other words of the original
            words = base.split()
            for i in rng.sample(range(60), rng.choice([0, 1, 1, 2])):
                words[i] = f"new{rng.random()}"
            texts.append(" ".join(words))
    sets, label = [_word_shares(t) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(_docs(spark, texts)).collect()}
    assert got == {i: (len(s), label[i], label[i] == i) for i, s in enumerate(sets)}


def test_near_duplicates_among_many_documents_of_one_template(spark):
    template, texts = [f"w{i}" for i in range(450)], []
    for i in range(300):  # 0.86 alike with the other of a pair, 0.80 with all others
        words = list(template)
        words[200:212] = [f"pair{i % 150}x{k}" for k in range(12)]
        words[300:329] = [f"own{i}x{k}" for k in range(29)]
        texts.append(" ".join(words))
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(_docs(spark, texts)).collect()}
    assert got == {i: i % 150 for i in range(300)}


def test_corpus_keeps_one_of_two_texts_that_share_four_fifths(spark):
    words = [f"w{i}" for i in range(204)]
    near, far = list(words), list(words)
    near[100:114] = [f"near{i}" for i in range(14)]  # 182 of 218 runs of five words shared
    far[100:124] = [f"far{i}" for i in range(24)]  # 172 of 228
    docs = _docs(spark, [" ".join(x) for x in (words, near, far)])
    assert {r.doc_id for r in corpus_pipeline.drop_copies(spark, docs, "").collect()} == {0, 2}


def test_no_documents(spark):
    none = _docs(spark, []).limit(0)
    assert near_dedup.near_duplicates(none).isEmpty()
    assert mixing.mix(none).isEmpty()
    assert quality_rules.judge(none).isEmpty()


def test_encoding_equals_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, rng = tokenizers.Tokenizer.from_file(path), random.Random(3)
    texts = ODD_TEXTS + ["".join(rng.choice("aabcdeehilnorst'1. \nTHÉé") for _ in range(80)) for _ in range(300)]
    for r in bpe.encode_documents(_docs(spark, texts), path).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.ids, r.decoded) == (ids, library.decode(ids, skip_special_tokens=False))


def test_packed_ids_come_back():
    rng = np.random.default_rng(4)
    for n, high in itertools.product((0, 1, 128, 129, 5000), (1, 2, 50, 50_000, 2**32 - 1)):
        ids = (rng.random(n) ** 3 * high).astype(np.uint32)
        assert (unpack(pack(ids)) == ids).all() and (unpack(pack(ids), n // 3, n // 2) == ids[n // 3:n // 2]).all()


def test_stored_tokens_come_back_in_order(spark, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_store.write_tokens(_docs(spark, ODD_TEXTS), f"{tmp_path}/ids", path)
    library, start = tokenizers.Tokenizer.from_file(path), 0
    for r in token_store.read_tokens(spark, f"{tmp_path}/ids").orderBy("doc_id").collect():
        want = library.encode(ODD_TEXTS[r.doc_id] or "", add_special_tokens=False).ids + [token_store.END_ID]
        assert (r.start, r.ids) == (start, want)
        start += len(want)


def test_toxic_sentences_are_found_in_unseen_documents(spark):
    clean, rng = _prose(5, 400), random.Random(6)
    texts = [t[:100] + f". You {rng.choice(['moron', 'loser', 'clown'])} again. " + t[100:] if i % 4 == 0 else t for i, t in enumerate(clean)]
    docs = _docs(spark, texts + ODD_TEXTS)
    labels = docs.where("doc_id < 400").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    weights = toxicity.train(docs, labels.where("doc_id < 300"))
    for r in docs.where("doc_id >= 300").select("doc_id", toxicity.toxicity(F.col("text"), weights).alias("t")).collect():
        toxic = r.doc_id < 400 and r.doc_id % 4 == 0
        assert (r.t.score >= 0.5) == toxic
        assert [texts[r.doc_id][s.start:s.end].split()[0] for s in r.t.sentences] == ["You"] * toxic


def test_base_counts_of_quality_rules(spark):
    texts = ODD_TEXTS + ["a b c\na b c\n x y\n x y\n#$ <tag>", *_prose(7, 3)]
    for r in quality_rules.judge(_docs(spark, texts)).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_mix_meets_its_targets(spark):
    texts, sources = _prose(8, 300) + ODD_TEXTS, ["a"] * 200 + ["b"] * 60 + [None] * 40 + ["c"] * len(ODD_TEXTS)
    rows = mixing.mix(_docs(spark, texts, sources=sources)).collect()
    assert len(rows) == len(texts)
    taken, target, size = Counter(), {}, Counter()
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        taken[sources[r.doc_id]] += r.taken
        size[sources[r.doc_id]] += r.size
        target[sources[r.doc_id]] = r.target
    assert math.isclose(sum(target.values()), 1.5 * sum(size.values()), rel_tol=1e-9)
    assert all(abs(taken[s] - target[s]) <= 60 for s in target)  # one document


def test_word_model_of_the_lattice_counts_exactly(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = _prose(9, 40) + ODD_TEXTS
    counts = Counter()
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for t in texts]
    for t in tokens[:30]:
        counts.update(t)
    n, kinds = sum(counts.values()), len(counts)
    for r in lattice_lm.score(_docs(spark, texts), F.col("doc_id") < 30, path).collect():
        t = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(counts[w] > 0 for w in t), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + kinds + 1)) for w in t), rel_tol=1e-9)
        assert -math.inf < r.score < 0


def test_lattice_scores_joined_and_looked_up_words_alike(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = _docs(spark, _prose(13, 20) + ODD_TEXTS)
    scores = []
    for size in (lattice_lm.FREQUENT_WORDS, 0):
        monkeypatch.setattr(lattice_lm, "FREQUENT_WORDS", size)
        scores.append({r.doc_id: r.score for r in lattice_lm.score(docs, F.col("doc_id") % 3 != 0, path).collect()})
    assert scores[0].keys() == scores[1].keys()
    assert all(math.isclose(x, scores[1][i], rel_tol=1e-9) for i, x in scores[0].items())


def test_expected_pieces_cover_every_byte():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = SentencePieceProcessor(model_file=path)
    size = np.array([1 if pieces.is_byte(i) else len(pieces.id_to_piece(i).removeprefix("▁").encode()) for i in range(pieces.get_piece_size())])
    texts = ["the", "mills", "straße", "日本語🎉", "x" * 70]
    words = next(word_slices(pa.array(texts)))
    counts = lattice_lm.Lattice(path, np.zeros(len(size))).expected_counts(words)
    assert math.isclose(counts @ size, sum(len(t.encode()) for t in texts), rel_tol=1e-9)


def test_language_model_rejects_signs_and_keeps_prose(spark):
    docs = _docs(spark, _prose(10, 200) + [t.upper().replace(" ", "!! ") for t in _prose(11, 5)] + ["", None])
    labels = docs.where("doc_id < 150").select("doc_id", F.lit(1).alias("quality"))
    judge = quality_lm.learn(docs, labels)
    kept = {r.doc_id for r in docs.where(judge.column(F.col("text"), F.col("lang"))["kept"]).collect()}
    assert len(kept & set(range(200))) >= 198 and not kept & set(range(200, 205)) and {205, 206} <= kept


def test_judging_takes_one_python_step(spark):
    """Each Python step of a task has a worker of its own, with its own memory."""
    docs = _docs(spark, ["some words of text"] * 8).withColumn("lang", F.lit("en"))
    judge = quality_lm.learn(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    plan = judge.judge(docs).where("verdict.kept").select("doc_id", "text")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_language_without_trusted_text_is_kept_unjudged(spark):
    greek = _prose(14, 20, "το ποτάμι κυλά πέρα από παλιούς μύλους και πράσινα χωράφια".split())
    docs = _docs(spark, _prose(10, 200) + greek * 2, ["en"] * 200 + ["el"] * 20 + [None] * 20)
    judge = quality_lm.learn(docs, docs.where("doc_id < 150").select("doc_id", F.lit(1).alias("quality")))
    got = docs.select("doc_id", judge.column(F.col("text"), F.col("lang")).alias("j")).select("doc_id", "j.*").collect()
    assert all(r.judged == (r.doc_id < 200) and (r.kept or r.judged) for r in got)


def test_language_model_learns_from_all_trusted_texts(spark, monkeypatch):
    seen, train = [], quality_lm.train
    monkeypatch.setattr(quality_lm, "train", lambda texts: seen.append(texts.count()) or train(texts))
    docs = spark.range(28_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("word "), "id").alias("text"), F.lit("en").alias("lang"))
    quality_lm.learn(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    assert seen == [sum(zlib.crc32(str(i).encode()) % quality_lm.HELD_BACK != 0 for i in range(28_000))]


def test_runs_that_workers_do_not_hold_count_alike(spark, monkeypatch):
    docs = _docs(spark, _prose(10, 200) + ["", None, "Ωmega", "a", *_prose(15, 20, ["zebra", "quartz"])])
    labels = docs.where("doc_id < 150").select("doc_id", F.lit(1).alias("quality"))
    verdicts = []
    for in_place in (quality_lm.IN_PLACE, 500, 1):
        monkeypatch.setattr(quality_lm, "IN_PLACE", in_place)
        judge = quality_lm.learn(docs, labels)
        assert (judge._model.rest is None) == (in_place > 500)
        verdicts.append({r.doc_id: r.verdict for r in judge.judge(docs).collect()})
    for other in verdicts[1:]:
        assert len(other) == docs.count()
        for doc_id, v in verdicts[0].items():
            assert other[doc_id][1:] == v[1:] and math.isclose(other[doc_id].surprise, v.surprise, rel_tol=1e-5)


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(12)
    vectors = [(i, [float(x) for x in rng.integers(-3, 4, 6) / 256]) for i in range(300)]  # many ties
    vectors += [(300, None), (301, [None] * 6), (302, [math.nan] * 6), (350, [1.0]), (351, [2.0])]
    got = {tuple(r) for r in vector_search.top_products(spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>")).collect()}
    want = {(350, 1, 351, 256 * 512)}
    for q in range(0, 300, 50):
        scores = sorted((-sum(round(256 * a) * round(256 * b) for a, b in zip(vectors[q][1], v)), i) for i, v in vectors[:300] if i != q)
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], start=1)}
    assert got == want


def test_preferences_share_the_prompt(spark):
    ask, good, bad = ("user", "Why?"), ("assistant", "Because."), ("assistant", "No.")
    rows = [(1, [ask, good], [ask, bad]), (2, [ask, good], [ask, good]), (3, None, [ask, bad]), (4, [ask, good, ask], [ask])]
    got = {r.pair_id: r for r in preferences.format_preferences(
        spark.createDataFrame(rows, f"pair_id int, chosen {preferences.TURN}, rejected {preferences.TURN}")).collect()}
    assert got[1].prompt == "<|user|>\nWhy?<|end|>\n" and got[1].chosen == "<|assistant|>\nBecause.<|end|>\n"
    assert [got[1].rejected[m.start:m.start + m.length] for m in got[1].rejected_mask] == ["No.<|end|>\n"]
    assert [(got[i].shared_turns, got[i].usable) for i in (1, 2, 3, 4)] == [(1, True), (2, False), (0, False), (1, False)]


def test_top_products_without_queries(spark):
    rows = [(1, [1.0, 2.0]), (2, [0.5, 1.0]), (50, [1.0]), (3, None)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    assert vector_search.top_products(vectors).collect() == []
    assert vector_search.top_products(vectors.limit(0)).collect() == []


def test_text_encoder_equals_the_library(monkeypatch):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, encoder, rng = Tokenizer.from_file(path), token_store.TextEncoder(path), random.Random(8)
    signs = ["a", "s", "ll", "é", "9", "'", ".", " ", "  ", "\n", "🙂", "漢", "<|endoftext|>", "x" * 50]
    monkeypatch.setattr(token_store, "MAX_CACHED", 500)  # forgets several times
    for _ in range(20):
        texts = ["".join(rng.choices(signs, k=rng.randint(0, 30))) for _ in range(200)] + [None]
        want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert [x.tolist() for x in encoder.texts(pa.array(texts))] == want
