"""Cleans a corpus for training, stage by stage, and encodes what is left.

Toxic documents go, later copies of long passages are cut out, one document of
each group of near duplicates stays, documents that hold benchmark passages go,
and the rest is encoded. Every stage takes the documents that the one before it
kept and, but for the last, returns rows of the same columns. The last returns
each document's id with its token ids and their byte offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm import byte_bpe, queries
from shoplens.llm.decontaminate import drop_contaminated
from shoplens.llm.line_dedup import drop_repeated_passages
from shoplens.llm.simhash import drop_near_duplicates
from shoplens.llm.toxicity import drop_toxic, toxicity_model
from shoplens.session import work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_toxic(docs, toxicity_model(docs, queries.training_labels(spark, sf_dir)))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_repeated_passages(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    rows = byte_bpe.encode(docs.select("doc_id", "text"), queries.byte_vocabulary(spark))
    return rows.select("doc_id", "tokens.ids", "tokens.offsets")


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_passages),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("byte-level BPE", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a table folder; each stage's result is written and read again."""
    docs, folder = queries.table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
