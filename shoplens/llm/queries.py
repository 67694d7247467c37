"""Named queries over a folder of corpus tables (documents, labels, benchmark, embeddings)."""

from __future__ import annotations

import os

from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import byte_bpe
from shoplens.llm.decontaminate import benchmark_hits
from shoplens.llm.katz import katz_scores
from shoplens.llm.line_dedup import drop_repeated_passages
from shoplens.llm.neighbours import nearest
from shoplens.llm.quality import quality_model, score_quality
from shoplens.llm.sharding import number_slots, rendezvous_shard
from shoplens.llm.simhash import simhash_groups
from shoplens.llm.suffix_dedup import without_repeats
from shoplens.llm.text import fold
from shoplens.llm.token_counts import with_token_counts


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def training_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labels open to training; those of fold 2 of 4 are kept for judging the classifiers."""
    return table(spark, root, "labels").where(fold("doc_id", 4) != 2)


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the later copies of passages of fifty words or more."""
    return drop_repeated_passages(table(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id of its group of near duplicates."""
    groups = simhash_groups(table(spark, root, "documents"))
    return groups.selectExpr("doc_id", "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint", "component_id")


def contamination(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words, how many lie inside passages of benchmark items, and which items those are."""
    hits = benchmark_hits(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return hits.selectExpr(
        "doc_id", "n_words", "n_hit", "CAST(size(items) AS BIGINT) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256", "n_hit > 0 AS contaminated",
    )


def neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest(table(spark, root, "embeddings"), "vec_id % 100 = 0")


def shards(spark: SparkSession, root: str, count: int = 16) -> DataFrame:
    """Every document's shard of ``count``, its place there, and the shard it would have with one more."""
    rows = table(spark, root, "documents").select(
        "doc_id",
        F.expr("CAST(coalesce(octet_length(text), 0) + 1 AS BIGINT) AS size"),
        F.expr("crc32(coalesce(text, '')) AS text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard("doc_id", dict.fromkeys(range(count), 1.0)).alias("shard"),
        rendezvous_shard("doc_id", dict.fromkeys(range(count + 1), 1.0)).alias("grown_shard"),
    )
    return number_slots(rows, "shard", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, root: str, folder: str | None = None, limit: int = 4096) -> DataFrame:
    """Every document's token count, and how many of its characters fit into ``limit`` tokens."""
    with open(tokenizer_file("piece_bpe_32k.model", folder), "rb") as file:
        model = spark.sparkContext.broadcast(file.read())
    docs = table(spark, root, "documents").select("doc_id", "text")
    return with_token_counts(docs, model, limit).selectExpr(
        "doc_id", "CAST(octet_length(coalesce(text, '')) AS BIGINT) AS n_bytes", "n_tokens",
        f"n_tokens > {limit} AS over_limit", "fit_chars",
    )


def byte_vocabulary(spark: SparkSession, folder: str | None = None) -> Broadcast:
    """The multilingual byte-level vocabulary, sent to each executor once (a few MB)."""
    return spark.sparkContext.broadcast(byte_bpe.Vocabulary.read(tokenizer_file("byte_bpe_multi_50k.tiktoken", folder)))


def encoded(spark: SparkSession, docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Digests of every text's token ids and of the bytes they decode to."""
    rows = byte_bpe.encode(docs.select("doc_id", "text"), byte_vocabulary(spark, folder), decoded=True)
    return rows.selectExpr(
        "doc_id", "CAST(size(tokens.ids) AS BIGINT) AS n_tokens",
        "sha2(array_join(CAST(tokens.ids AS ARRAY<STRING>), ','), 256) AS ids_sha256", "sha2(tokens.decoded, 256) AS decoded_sha256",
    )


def byte_tokens(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """All documents encoded and decoded again."""
    return encoded(spark, table(spark, root, "documents"), folder)


def language_model(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log probability under a model of runs of three words, counted in nine tenths of them."""
    held = "pmod(crc32(coalesce(CAST(doc_id AS STRING), '')), 10) = 0"
    return katz_scores(table(spark, root, "documents"), held, order=3)


def quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's chance of being good text; 0.7 or more counts as good."""
    docs = table(spark, root, "documents")
    model = quality_model(docs, training_labels(spark, root))
    return score_quality(docs.select("doc_id", "text"), model, score="score").select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", F.expr("int(score >= 0.7)").alias("predicted")
    )


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What every document keeps when strings of 200 bytes that start at several places are removed everywhere."""
    return without_repeats(table(spark, root, "documents").select("doc_id", "text")).selectExpr(
        "row.doc_id", "CAST(octet_length(coalesce(text, '')) AS BIGINT) AS n_bytes", "kept.n_removed", "kept.n_spans",
        "sha2(kept.bytes, 256) AS kept_sha256",
    )
