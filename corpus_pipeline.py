"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes ``(spark, docs, tables_dir)`` and works on all rows that the one before it kept. Its
result is written as Parquet and read again for the next stage, so a lost executor never repeats
an earlier stage. All but the last return the columns they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.llm import bpe, mixing, near_dedup, quality_lm, toxicity
from parcelstar.llm.tables import read, save


def keep_readable(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a language model of trusted text finds too surprising or too repetitive."""
    judge = quality_lm.learn(docs, read(spark, tables_dir, "labels"))
    return judge.judge(docs).where("verdict.kept").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not."""
    weights = toxicity.train(docs, read(spark, tables_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), weights)["score"] < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group that shares 80 percent or more."""
    copies = near_dedup.near_duplicates(docs, percent=80).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source gets its share of the mix."""
    copies = mixing.mix(docs).groupBy("doc_id").agg(F.max("copies").alias("copies"))
    return (docs.alias("d").join(copies.alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")))
            .select(F.explode(F.array_repeat(F.struct("d.*"), F.col("c.copies"))).alias("d")).select("d.*"))


def encode_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return docs.select("doc_id", "source", bpe.encode(F.col("text"), path).alias("ids"))


STAGES = [
    ("quality classifier", keep_readable),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_copies),
    ("source mix", mix_sources),
    ("token ids", encode_text),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
