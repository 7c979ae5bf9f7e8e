"""Rules for text quality: repetition, and divergence from a language's usual histograms.

For each document two histograms are taken: how its characters fall into classes, and how often
it uses common function words. The same histograms summed over all documents of a language are
the reference. Text far from its language's reference, by Jensen-Shannon distance, is no prose: lists
of navigation links, shouting, or words full of signs. A few words give a histogram that says
little, so a distance only counts from a minimum length on.

Everything is built-in column functions. Counting stays within the row, so a document is never
spread over rows, and only one small sum for each language is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.llm.tables import read, save

# Frequent function words of English, French, German and Spanish.
COMMON_WORDS = """
the of and to a in is that it for on with
de la le et les des en un une du est pour
der die und das von den mit ist ein eine auf nicht
el los que las por con para una se del su al
""".split()

MIN_WORDS = 50
MIN_CHARACTERS = 200
MIN_WORDS_FOR_COMMON = 150
MAX_CHARACTER_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.6

_SPACES = " \t\n\x0b\x0c\r"
_SPACE = r"\\x20\\x09-\\x0D"


def _counts(docs: DataFrame) -> DataFrame:
    """Base counts and the two histograms of ``docs(doc_id, lang, text)``, each from one pass."""
    words = docs.select(
        "doc_id", "lang", F.coalesce("text", F.lit("")).alias("text")).selectExpr(
        "doc_id", "lang", "text", f"filter(split(text, '[{_SPACE}]+'), w -> w != '') AS words",
        # Lower-case letters are most of a text; the other classes are counted in what is left.
        "regexp_replace(text, '\\\\p{Ll}+', '') AS rest",
        f"filter(split(text, '\\n', -1), l -> l rlike '[^{_SPACE}]') AS lines")
    # A window's hash shares a number with its place, so sorting brings equal windows together.
    windows = words.selectExpr(
        "*", "size(words) AS n", "shiftleft(1L, length(bin(size(words)))) - 1 AS places").selectExpr(
        "*", """array_sort(transform(if(n >= 3, sequence(0, n - 3), array()),
                i -> (xxhash64(words[i], words[i + 1], words[i + 2]) & ~places) | i)) AS windows""")
    found = windows.selectExpr(
        "*", """array_sort(transform(filter(windows, (w, i) -> (w & ~places) = (get(windows, i - 1) & ~places)
                OR (w & ~places) = (get(windows, i + 1) & ~places)), w -> w & places)) AS repeated""",
        f"filter(words, w -> w IN ({', '.join(repr(w) for w in COMMON_WORDS)})) AS common")
    signs = "length(rest) - length(translate(rest, '{}', ''))"
    return found.selectExpr(
        "doc_id", "lang", "CAST(n AS BIGINT) AS n_words",
        f"CAST(length(text) - ({signs.format(_SPACES)}) AS BIGINT) AS word_chars",
        f"CAST({signs.format('#*$%&|<>')} AS BIGINT) AS n_symbols",
        "CAST(size(lines) - size(array_distinct(lines)) AS BIGINT) AS n_dup_lines",
        """aggregate(transform(repeated, (p, i) -> least(3L, coalesce(get(repeated, i + 1) - p, 3L))), 0L, (s, x) -> s + x)
           AS n_repeat_words""",
        f"""array(length(text) - length(rest), regexp_count(rest, '\\\\p{{Lu}}'), regexp_count(rest, '\\\\p{{N}}'),
            {signs.format(_SPACES)}, {signs.format('.,;:?-')}, {signs.format('!#*$%&|<>')}) AS characters""",
        f"""transform(array({', '.join(repr(w) for w in COMMON_WORDS)}), k -> size(filter(common, w -> w = k))) AS common""")


def _total(histogram: str) -> str:
    return f"aggregate({histogram}, 0D, (s, x) -> s + x)"


def _distance(a: str, b: str) -> str:
    """Jensen-Shannon distance of two histograms, from 0 to 1."""
    share = lambda h: f"transform({h}, x -> x / greatest({_total(h)}, 1D))"
    half = "IF(p.a > 0, p.a * log2(2 * p.a / (p.a + p.b)), 0D) + IF(p.b > 0, p.b * log2(2 * p.b / (p.a + p.b)), 0D)"
    return f"sqrt(greatest(0D, aggregate(zip_with({share(a)}, {share(b)}, (a, b) -> named_struct('a', a, 'b', b)), 0D, (s, p) -> s + {half}) / 2))"


def judge(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, lang, text)`` → counts, ``base_failed``, the two distances and ``kept``.

    A null text is empty. Documents without a language are compared with each other.
    """
    counted = save(_counts(docs), "text-counts")
    parts = {"characters": 6, "common": len(COMMON_WORDS)}
    sums = counted.groupBy("lang").agg(*(F.sum(F.col(h)[i]).cast("double").alias(f"{h}_{i}") for h, n in parts.items() for i in range(n)))
    references = sums.select(F.col("lang").alias("its_lang"), *(F.array(*(f"{h}_{i}" for i in range(n))).alias(f"usual_{h}") for h, n in parts.items()))
    return (counted.join(references, F.col("lang").eqNullSafe(F.col("its_lang")))
            .selectExpr("*", f"{_distance('characters', 'usual_characters')} AS character_distance",
                        f"{_distance('common', 'usual_common')} AS word_distance",
                        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > 50 * n_words AS base_failed")
            .selectExpr("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                        f"""NOT base_failed AND NOT (word_chars >= {MIN_CHARACTERS} AND character_distance > {MAX_CHARACTER_DISTANCE})
                        AND NOT (n_words >= {MIN_WORDS_FOR_COMMON} AND word_distance > {MAX_WORD_DISTANCE}) AS kept""",
                        "character_distance", "word_distance"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of ``documents`` read like prose of their language."""
    return judge(read(spark, tables_dir, "documents"))
