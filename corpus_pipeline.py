"""Turn crawled documents into training tokens.

Documents of low quality go first, then repeated lines, near-duplicates and documents that hold a
passage of a benchmark; what is left is encoded. Every stage gets all that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cellar.llm import bpe, decontaminate, line_dedup, quality_classifier, queries, simhash
from cellar.sources import read_parquet
from cellar.workspace import discard, fresh_path, stored, table_path


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Stored documents with a unique ``row_key``, as ids may be null or repeated."""
    return stored(docs.withColumn("row_key", F.monotonically_increasing_id()), "keyed-documents")


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = queries.learned_quality(spark, sf_dir)
    return docs.where(quality_classifier.quality_score(model)("text") >= 0.3)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with one occurrence of each group of similar lines; n_chars follows the text."""
    deduplicated = line_dedup.remove_repeated_lines(docs, carry=docs.columns)
    return deduplicated.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id; null ids come last."""
    keyed = with_row_keys(docs)
    rows = keyed.select(F.col("row_key").alias("doc_id"), "text")
    groups = simhash.near_duplicates(rows, shingle=3, bits=3).withColumnRenamed("doc_id", "row_key")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    named = groups.join(keyed.select("row_key", "doc_id"), "row_key")
    first = named.groupBy("component_id").agg(F.min(order).alias("first")).select("first.row_key")
    return keyed.join(first, "row_key", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    benchmark = read_parquet(spark, table_path(sf_dir, "benchmark"))
    keyed = with_row_keys(docs)
    leaks = decontaminate.find_overlaps(keyed.select(F.col("row_key").alias("doc_id"), "text"), benchmark)
    return keyed.join(leaks.select(F.col("doc_id").alias("row_key")), "row_key", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document: doc_id, token_ids, n_tokens."""
    tokens = bpe.encode_texts(docs, queries.tokenizer_file())
    return tokens.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored and read again.

    Once a stage has been stored, the result of the stage before it is deleted.
    """
    docs, last = read_parquet(spark, table_path(sf_dir, "documents")), None
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = read_parquet(spark, path)
        if last:
            discard(spark, last)
        last = path
    return docs
