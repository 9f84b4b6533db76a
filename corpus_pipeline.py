"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes a Spark session, the previous stage's output, and the input data directory.
Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from dimhist.jobs.model import read_input
from dimhist.llm import jobs
from dimhist.llm.repeats import remove_repeats
from dimhist.llm.simhash import drop_near_duplicates
from dimhist.sources.scratch import materialize, releasing_shuffles


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in ``sf_dir``.

    Documents with no words are also dropped.
    """
    return docs.filter(
        jobs.fit_quality_classifier(spark, sf_dir).score("text")
        >= jobs.QUALITY_THRESHOLD
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(
        docs, shingle=jobs.SHINGLE_WORDS, radius=jobs.MAX_HAMMING_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, dropping documents this leaves empty."""
    row = col("row")
    kept_text = col("kept_text")
    n_removed = col("n_removed")
    n_chars = when(n_removed > 0, length(kept_text)).otherwise(row.n_chars)
    return (
        remove_repeats(docs, jobs.MIN_REPEAT_WORDS)
        .filter((n_removed == 0) | (n_removed < col("n_words")))
        .select(
            row.withField("text", kept_text).withField("n_chars", n_chars).alias("row")
        )
        .select("row.*")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight. Upsampled documents appear as duplicate rows."""
    return jobs.build_weighted_mix(docs).documents


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning token IDs plus hashes of the IDs and the decoded text."""
    return jobs.tokenize_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input documents, materializing each result to shared storage."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        with releasing_shuffles(spark):
            docs = materialize(result)
    return docs
