"""The operators applied, with production settings, to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from cellar.llm import (
    alignment,
    bpe,
    decontaminate,
    language_id,
    line_dedup,
    mixing,
    phrases,
    quality_classifier,
    quality_rules,
    simhash,
    substring_dedup,
    toxicity,
)
from cellar.llm.samples import in_fold
from cellar.sources import read_parquet
from cellar.workspace import table_path

TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def piece_tokenizer_file() -> str:
    """The SentencePiece model in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_TOKENIZER)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(folder, name))


def _judged(scores: DataFrame, held_out, threshold: float = 0.3) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is toxic; a quarter of the labels is held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.learn_toxicity(docs, labels.where(~in_fold(4, 2)))
    return _judged(toxicity.score_toxicity(docs, model), in_fold(4, 2))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text decoded from them."""
    ids = bpe.encode_texts(_table(spark, folder, "documents"), tokenizer_file())
    return bpe.decode_ids(ids, tokenizer_file()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def learned_quality(spark: SparkSession, folder: str) -> quality_classifier.QualityModel:
    """The quality model of a folder: trusted good documents against unlabelled ones."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    good = labels.where((F.col("quality") == 1) & ~in_fold(5, 0)).select("doc_id")
    return quality_classifier.learn_quality(docs, good, docs.where(~in_fold(5, 0)).select("doc_id"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is good text; a fifth of the labels is held out."""
    scores = quality_classifier.score_quality(
        _table(spark, folder, "documents"), learned_quality(spark, folder)
    )
    return _judged(scores, in_fold(5, 0))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document; a third of the known languages is held out."""
    docs = _table(spark, folder, "documents")
    model = language_id.learn_language(docs.where(~in_fold(3, 1)))
    found = language_id.identify_language(docs, model)
    return found.select("doc_id", in_fold(3, 1).alias("held_out"), "lang_pred", "score", "rejected")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of each document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, bits=3)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document and whether the quality rules keep it."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    return quality_rules.apply_rules(docs, quality_rules.learn_rules(docs, labels))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's word counts and the digest of what is left without repeated passages."""
    kept = substring_dedup.remove_repeats(_table(spark, folder, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, and where."""
    return decontaminate.find_overlaps(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with one occurrence of each group of similar lines."""
    return line_dedup.remove_repeated_lines(_table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2 and 3 in turn, takes from each document."""
    plan = mixing.plan_mix(_table(spark, folder, "documents"), weights=[1, 2, 3], most_repeats=3)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def tokenizer_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of the byte-level and the SentencePiece vocabulary correspond in each document."""
    return alignment.count_links(_table(spark, folder, "documents"), tokenizer_file(), piece_tokenizer_file())


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return phrases.collocations(_table(spark, folder, "documents"), least=100, longest=5, top=2000)
