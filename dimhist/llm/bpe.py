"""Distributed BPE encoding and decoding of full texts, using a tree merge for long texts.

A long text is recursively bisected into short pieces, ignoring word and token boundaries. Spark
encodes the pieces in parallel, then regroups and merges them pairwise. Each boundary is re-encoded
in a window that grows until its tokens align with both sides, so the ids exactly match those from
encoding the full text at once. A short text is a single leaf and is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    collect_list,
    count,
    explode,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from dimhist.llm.arrays import to_list_array, counts_to_offsets, iter_chunks
from dimhist.llm.bpe_tokenizer import BpeTokenizer, bisect_text
from dimhist.llm.words import text_digest

_ENCODED_SCHEMA = "token_ids array<int>, decoded string"


def encode_texts(
    docs: DataFrame,
    tokenizer_file: str | Path,
    *,
    id: Column | str = "doc_id",
    text: str = "text",
    decode: bool = False,
    leaf_length: int = 32_768,
) -> DataFrame:
    """Return ``id`` and ``token_ids`` for each row, plus the ``decoded`` text if ``decode`` is set.

    Null text is encoded as an empty string. Each input row yields one output row, even if its id
    is null or duplicated. To retain additional columns, pass a struct as ``id``.

    Args:
        tokenizer_file: A BPE tokenizer in the JSON format of the ``tokenizers`` library. It is read
            on the driver and shipped to executors, so they do not need access to the file.
        leaf_length: Texts longer than this many characters are encoded in pieces.
    """
    if leaf_length < 1:
        raise ValueError("a piece needs at least one character")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    texts = docs.select(id, make_valid_utf8(coalesce(text, lit("")))).toDF("id", "text")
    is_long = when(octet_length("text") > leaf_length, length("text") > leaf_length)
    is_long = is_long.otherwise(False)

    short_encoded = texts.filter(~is_long).select(
        "id", _encode_column(tokenizer_json, "text", decode).alias("result")
    )
    long_encoded = _encode_in_pieces(
        texts.filter(is_long), tokenizer_json, leaf_length, decode
    )
    encoded = short_encoded.unionByName(long_encoded).select("id", "result.*")
    return encoded if decode else encoded.drop("decoded")


def decode_ids(token_ids: Column | str, tokenizer_file: str | Path) -> Column:
    """Decode token ids, skipping null and unknown ids. A null array decodes to an empty string."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for tokenizer, id_lists in _with_tokenizer(tokenizer_json, batches):
            yield pa.array(
                (tokenizer.decode(ids.values.to_numpy()) for ids in id_lists),
                pa.string(),
            )

    return decode_batches(coalesce(array_compact(token_ids), array()))


def _encode_column(tokenizer_json: str, text: str, decode: bool) -> Column:
    @arrow_udf(_ENCODED_SCHEMA)
    def encode_leaves(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for tokenizer, texts in _with_tokenizer(tokenizer_json, batches):
            for chunk in iter_chunks(texts):
                yield _build_result_array(
                    tokenizer, [*map(tokenizer.encode, chunk)], decode
                )

    return encode_leaves(text)


def _encode_in_pieces(
    texts: DataFrame, tokenizer_json: str, leaf_length: int, decode: bool
) -> DataFrame:
    """Split long texts, encode the pieces in parallel and merge the results.

    Duplicate rows are counted and re-expanded afterwards, so each group holds one copy of a text.
    """

    @arrow_udf("array<string>")
    def split_texts(texts: pa.Array) -> pa.Array:
        pieces = (bisect_text(text.as_py(), leaf_length) for text in texts)
        return pa.array(pieces, pa.list_(pa.string()))

    @arrow_udf(_ENCODED_SCHEMA)
    def merge_leaves(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for tokenizer, leaf_lists in _with_tokenizer(tokenizer_json, batches):
            for leaves in leaf_lists:
                pieces = [
                    (leaf["piece"].as_py(), leaf["ids"].values.to_numpy())
                    for leaf in leaves
                ]
                yield _build_result_array(
                    tokenizer, [tokenizer.concatenate(pieces)[1]], decode
                )

    piece_columns = "id", "digest", "number", "piece"
    hashed_texts = texts.select("id", text_digest("text").alias("digest"), "text")
    pieces = hashed_texts.select(
        "id", "digest", posexplode(split_texts("text")).alias("number", "piece")
    )
    leaf = struct(
        "number",
        "piece",
        _encode_column(tokenizer_json, "piece", False).token_ids.alias("ids"),
    )
    return (
        pieces.groupBy(*piece_columns)
        .agg(count("*").alias("rows"))
        .withColumn("leaf", leaf)
        .repartition("id", "digest")
        .groupBy("id", "digest", "rows")
        .agg(sort_array(collect_list("leaf")).alias("leaves"))
        .select("id", "rows", merge_leaves("leaves").alias("result"))
        .select("id", "result", explode(sequence(lit(1), "rows")))
        .select("id", "result")
    )


def _with_tokenizer(
    tokenizer_json: str, batches: Iterator[pa.Array]
) -> Iterator[tuple[BpeTokenizer, pa.Array]]:
    """Yield each batch with a per-task tokenizer, loaded lazily so empty tasks skip it."""
    tokenizer = None
    for batch in batches:
        tokenizer = tokenizer or BpeTokenizer(tokenizer_json)
        yield tokenizer, batch


def _build_result_array(
    tokenizer: BpeTokenizer, encodings: Sequence[np.ndarray], decode: bool
) -> pa.Array:
    ids = to_list_array(
        np.concatenate(encodings), counts_to_offsets([*map(len, encodings)])
    )
    texts = pa.array(
        [tokenizer.decode(row) if decode else None for row in encodings], pa.string()
    )
    return pa.StructArray.from_arrays([ids, texts], ["token_ids", "decoded"])
