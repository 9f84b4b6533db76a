"""Resample the sources of a corpus to target weights, measured in words.

A source whose target is 1.4 times its size contributes one guaranteed copy of every document. The
remaining 0.4 is drawn by Pareto order sampling (Rosen, 1997): each document has an inclusion
probability for one extra copy and is ranked by the odds of a uniform random number divided by its
inclusion odds. The sample size is the sum of the inclusion probabilities. Ranking is a
range-partitioned sort of a few numeric columns, so a large source is spread over many tasks. It
produces one rank cutoff per source, and applying the cutoffs does not shuffle any text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from dimhist.llm.words import word_count
from dimhist.operators.joins import KeyTable
from dimhist.operators.timeline import with_window_columns, sum_before
from dimhist.sources.scratch import materialize

# By default, a document with this many words gets half the favour score of a very long one.
_SNIPPET_WORDS = 100


@dataclass(frozen=True)
class Mix:
    """The result of ``mix_sources``.

    Attributes:
        allocation: One row per input row, with its ``id``, ``source`` and ``size``, the
            ``source_size`` and ``target`` of its source, and its number of ``copies``.
        documents: The unchanged input rows, each repeated ``copies`` times.
    """

    allocation: DataFrame
    documents: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    scale: float = 1.0,
    max_copies: int = 1,
    tolerance: float = 0.005,
    favour: Column | None = None,
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    seed: int = 0,
) -> Mix:
    """Sample ``scale`` times the word count of ``docs``, split by ``weights`` (source, weight).

    Each source is capped at ``max_copies`` times its size, and any shortfall is redistributed to
    the other sources. A null source is treated like any other. Sources without a positive weight
    are excluded, as are texts that are null or have no words. Random numbers are hashes of seed, id
    and text, so results are deterministic under any partitioning and duplicate rows are sampled
    together.

    Args:
        tolerance: Allowed relative deviation from a target. If the fixed-size sample deviates by
            more, as happens in small sources, its rank cutoff is adjusted until the deviation is
            within the tolerance plus half a document.
        favour: An expression from 0 to 1, such as a quality score, that raises or lowers a
            document's inclusion probability. The expected word count stays on target. The default
            down-weights short documents.
    """
    if scale < 0 or max_copies < 1:
        raise ValueError(
            "the scale must not be negative, and max_copies must be at least 1"
        )
    hash_bits = shiftrightunsigned(xxhash64(lit(seed), id, text), 12)
    docs_with_stats = docs.select(
        struct("*").alias("row"),
        col(id).alias("id"),
        col(source).alias("source"),
        word_count(text).alias("size"),
        ((hash_bits + 0.5) / 2.0**52).alias("draw"),
        lit(favour).cast("double").alias("favour"),
    )
    size_score = col("size") / (col("size") + _SNIPPET_WORDS)
    clamped_favour = least(greatest(coalesce("favour", size_score), lit(0.0)), lit(1.0))
    # Use decimals so that sums do not depend on aggregation order.
    docs_with_stats = docs_with_stats.withColumn(
        "favour", clamped_favour.cast("decimal(7, 6)")
    )

    doc_stats = materialize(docs_with_stats.drop("row"))
    quotas = KeyTable.of(_compute_quotas(doc_stats, weights, scale, max_copies))
    cutoffs = _compute_rank_cutoffs(quotas.join_to(doc_stats, ["source"]), tolerance)
    sampling_plan = KeyTable.of(_join_on_source(quotas.rows, cutoffs))

    def with_copies(df: DataFrame) -> DataFrame:
        extra_copy = when(_pareto_rank() <= col("cut"), 1).otherwise(0)
        copies = (
            when(col("size") > 0, col("certain") + extra_copy).otherwise(0).cast("int")
        )
        return sampling_plan.join_to(df, ["source"]).withColumn("copies", copies)

    return Mix(
        with_copies(doc_stats).select(
            "id", "source", "size", "source_size", "target", "copies"
        ),
        with_copies(docs_with_stats).select(inline(array_repeat("row", "copies"))),
    )


def assign_cyclic_weights(sources: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Weight a column's sorted distinct values (nulls last) by cycling through ``pattern``."""
    distinct = sources.toDF("source").distinct().withColumn("is_null", isnull("source"))
    numbered = with_window_columns(
        distinct, ["is_null", "source"], {"number": sum_before(lit(1))}
    )
    index = pmod("number", len(pattern)).cast("int")
    return numbered.select(
        "source", get(lit([*map(float, pattern)]), index).alias("weight")
    )


def _compute_quotas(
    doc_stats: DataFrame, weights: DataFrame, scale: float, max_copies: int
) -> DataFrame:
    """Compute each source's target, guaranteed copies (``certain``) and sampling parameters."""
    size, favour = col("size"), col("favour")
    totals = doc_stats.groupBy("source").agg(
        F.sum(size).alias("source_size"),
        count_if(size > 0).alias("candidates"),
        F.sum(when(size > 0, favour)).cast("double").alias("favours"),
        try_divide(F.sum(size * favour).cast("double"), F.sum(size)).alias(
            "mean_favour"
        ),
    )
    weights_df = weights.toDF("source", "weight").filter(col("weight") > 0)
    weights_df = weights_df.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    targets = _with_targets(
        materialize(_join_on_source(totals, weights_df)), scale, max_copies
    )

    rate = zeroifnull(try_divide("target", "source_size"))
    quotas = targets.withColumns({"certain": floor(rate), "rest": rate - floor(rate)})
    mean_probability = _inclusion_probability(try_divide("favours", "candidates"))
    sample_size = F.round(col("candidates") * mean_probability).alias("sample_size")
    output_columns = "source", "source_size", "target", "certain", "rest", "mean_favour"
    return quotas.select(*output_columns, sample_size)


def _with_targets(sources: DataFrame, scale: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` by water-filling: weight times a common level, up to its cap.

    Sources saturate in ascending order of cap / weight. For each source, assuming that all earlier
    ones are capped gives a lower bound on the level, which is exact for the first uncapped source.
    """
    weight = col("weight")
    cap = col("source_size") * max_copies
    total_words, total_weight = (
        sources.agg(F.sum("source_size"), F.sum(weight)).fillna(0).first()
    )
    weighted = sources.filter(weight > 0).withColumn("full_at", cap / weight)
    prefix_sums = {"capped_words": sum_before(cap), "capped_weight": sum_before(weight)}
    cumulative = with_window_columns(weighted, ["full_at", "source"], prefix_sums)
    uncapped_weight = greatest(total_weight - col("capped_weight"), weight)
    candidate_level = (scale * total_words - col("capped_words")) / uncapped_weight
    level = cumulative.agg(F.max(candidate_level)).first()[0] or 0.0
    return sources.withColumn(
        "target", least(cap.cast("double"), level * zeroifnull(weight))
    )


def _inclusion_probability(favour: Column) -> Column:
    """Return the probability of an extra copy, in [0, 1] with a word-weighted mean of ``rest``."""
    fraction = col("rest")
    return fraction + fraction * (1 - fraction) * (favour - col("mean_favour"))


def _pareto_rank() -> Column:
    """Return the random draw's odds divided by the inclusion odds, or null if the latter are 0."""
    draw = col("draw")
    probability = _inclusion_probability(col("favour").cast("double"))
    return try_divide(draw * (1 - probability), (1 - draw) * probability)


def _compute_rank_cutoffs(doc_stats: DataFrame, tolerance: float) -> DataFrame:
    """Compute ``cut``, the maximum rank included in each source's sample."""
    target_sample_words = (col("rest") * col("source_size")).alias("wanted")
    ranks = (
        doc_stats.filter((col("size") > 0) & (col("rest") > 0))
        .groupBy(
            "source",
            _pareto_rank().alias("rank"),
            "target",
            "sample_size",
            target_sample_words,
        )
        .agg(count("*").alias("rows"), F.sum("size").alias("words"))
    )
    prefix_sums = {
        "rows_before": sum_before(col("rows")),
        "words_before": sum_before(col("words")),
    }
    cumulative = with_window_columns(ranks, ["rank"], prefix_sums, within=["source"])
    deviation = (col("words_before") + col("words") / 2 - col("wanted")) / col("target")
    in_sample = col("rows_before") < col("sample_size")
    sampled = cumulative.filter(
        (deviation < -tolerance) | in_sample & (deviation <= tolerance)
    )
    return sampled.groupBy("source").agg(F.max("rank").alias("cut"))


def _join_on_source(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join two DataFrames with one row per source, using null-safe equality."""
    renamed = right.withColumnRenamed("source", "other")
    return left.join(renamed, col("source").eqNullSafe(col("other")), "left").drop(
        "other"
    )
