"""Jobs that run the corpus operators with production settings on a directory of tables.

Each job takes a Spark session and the data directory, and reports on every row of its input table.
Large outputs are reported as digests; the underlying operators return the texts, spans and ids.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from dimhist.jobs.model import read_input
from dimhist.llm.bpe import encode_texts
from dimhist.llm.mixing import Mix, mix_sources, assign_cyclic_weights
from dimhist.llm.neighbours import nearest_neighbours
from dimhist.llm.quality import QualityModel, fit_quality_model
from dimhist.llm.repeats import remove_repeats
from dimhist.llm.sharding import assign_shards
from dimhist.llm.simhash import simhash_groups
from dimhist.llm.token_counts import count_tokens, read_vocabulary
from dimhist.llm.words import normalize_whitespace, text_digest, encode_utf8

QUALITY_THRESHOLD = 0.7
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
MIN_REPEAT_WORDS = 13
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MAX_COPIES = 2
NUM_SHARDS = 8
QUERY_ID_MODULUS = 20
NUM_NEIGHBOURS = 20
BPE_FILE = "word_bpe_49k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a quarter of the labels from training."""
    score = fit_quality_classifier(spark, data_dir).score("text").alias("score")
    docs = read_input(spark, data_dir, "documents")
    scored = docs.select("doc_id", _is_held_out().alias("held_out"), score)
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the weighted source mix."""
    allocation = build_weighted_mix(read_input(spark, data_dir, "documents")).allocation
    sampled_words = (col("size") * col("copies")).alias("taken")
    return allocation.select(
        col("id").alias("doc_id"), "size", "source_size", "target", sampled_words
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded text."""
    return tokenize_documents(
        read_input(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, keeping identical texts together."""
    docs = read_input(spark, data_dir, "documents").select(
        "doc_id",
        (length(encode_utf8("text")).cast("long") + 1).alias("size"),
        crc32(encode_utf8("text")).alias("text_crc32"),
        text_digest("text").alias("digest"),
        lit("bytes").alias("law"),
    )
    sharded = assign_shards(
        docs, NUM_SHARDS, size="size", group="digest", order="doc_id"
    )
    # ``grown_shard`` (a row's shard after adding one more) is only defined for key-based sharding.
    return sharded.drop("digest").withColumn("grown_shard", lit(None).cast("int"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the nearest neighbours of those whose id is a multiple of 20."""
    vectors = read_input(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    neighbours = nearest_neighbours(queries, vectors, NUM_NEIGHBOURS)
    return neighbours.withColumnRenamed("neighbour_id", "vec_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    docs = read_input(spark, data_dir, "documents")
    return simhash_groups(
        docs, shingle=SHINGLE_WORDS, radius=MAX_HAMMING_DISTANCE
    ).select(
        col("id").alias("doc_id"),
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("group_id").alias("component_id"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document and hash the remaining text."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated_digest = sha2(normalize_whitespace("kept_text"), 256).alias(
        "kept_sha256"
    )
    return remove_repeats(docs, MIN_REPEAT_WORDS).select(
        "row.doc_id", "n_words", "n_removed", deduplicated_digest
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's most likely unigram segmentation."""
    counts = count_tokens(
        "text",
        read_vocabulary(_resolve_tokenizer_path(tokenizer_dir, SENTENCEPIECE_FILE)),
    )
    docs = read_input(spark, data_dir, "documents")
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")


def fit_quality_classifier(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents, excluding the holdout set."""
    labels = read_input(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_quality_model(read_input(spark, data_dir, "documents"), labels)


def build_weighted_mix(docs: DataFrame) -> Mix:
    """Build the source mix for ``docs`` using the production weights."""
    weights = assign_cyclic_weights(docs.select("source"), SOURCE_WEIGHTS)
    return mix_sources(docs, weights, scale=MIX_SCALE, max_copies=MAX_COPIES)


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's ``token_ids``, token count, and digests of the ids and decoded text."""
    encoded = encode_texts(
        docs, _resolve_tokenizer_path(tokenizer_dir, BPE_FILE), decode=True
    )
    decimal_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return encoded.select(
        col("id").alias("doc_id"),
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(decimal_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> Path:
    """Resolve ``filename`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
