"""End-to-end pipeline tests on the sample documents plus injected synthetic cases."""

from collections import Counter
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from dimhist.llm.jobs import BPE_FILE
from tests.helpers import collect_dicts
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    read_column_by_id,
)

SYNTHETIC_DOC_IDS = range(9001, 9008)
ORIGINAL, COPY, NEAR_COPY, QUOTED, QUOTING, JUNK, CLEAN = SYNTHETIC_DOC_IDS


def generate_synthetic_texts(clean_text: str) -> dict[int, str]:
    """Generate synthetic documents by sampling words from high-quality text."""
    rng, words = Random(0), clean_text.split(" ")
    lengths = 900, 60, 200, 200, 200, 200
    original, passage, *fillers = (
        " ".join(rng.choices(words, k=length)) for length in lengths
    )
    return {
        ORIGINAL: original,
        COPY: original,
        NEAR_COPY: f"{original} end.",
        QUOTED: f"{fillers[0]} {passage}",
        QUOTING: f"{fillers[1]} {passage} {fillers[2]}",
        JUNK: "### ".join(rng.choices(words, k=300)),
        CLEAN: fillers[3],
    }


@pytest.fixture(scope="module")
def stages(spark, sample_dir, tmp_path_factory) -> list[list[dict]]:
    """Run the pipeline and return each stage's input rows, followed by the final output."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    (corpus_dir / "labels.parquet").symlink_to(sample_dir / "labels.parquet")
    rows = pq.read_table(sample_dir / "documents.parquet").to_pylist()
    labels = read_column_by_id(sample_dir, "labels", "quality")
    clean_texts = (
        row["text"] for row in rows if labels.get(row["doc_id"]) and row["lang"] == "en"
    )
    injected = [
        *generate_synthetic_texts(" ".join(clean_texts)).items(),
        *enumerate(EDGE_CASE_TEXTS, 9100),
    ]
    injected += [injected[0], (None, injected[0][1]), (None, None)]
    rows += [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in injected
    ]
    rows = [row | dict.fromkeys(CONFLICTING_COLUMN_NAMES, "extra") for row in rows]
    pq.write_table(pa.Table.from_pylist(rows), corpus_dir / "documents.parquet")

    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs, sf_dir: stage_inputs.append(
            collect_dicts(docs)
        ) or stage(spark, docs, sf_dir)

    with pytest.MonkeyPatch.context() as patch:
        wrapped_stages = [
            (name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES
        ]
        patch.setattr(corpus_pipeline, "STAGES", wrapped_stages)
        result = collect_dicts(corpus_pipeline.run(spark, str(corpus_dir)))
    return [*stage_inputs, result]


def extract_synthetic_texts(rows: list[dict]) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] for row in rows if row["doc_id"] in SYNTHETIC_DOC_IDS
    }


def test_all_stages_except_last_preserve_columns(stages):
    assert all(list(rows[0]) == list(stages[0][0]) for rows in stages[:-1])
    assert all(
        row[column] == "extra"
        for row in stages[-2]
        for column in CONFLICTING_COLUMN_NAMES
    )


def test_quality_filter_drops_junk_and_keeps_clean_documents(stages):
    assert extract_synthetic_texts(stages[1]) == {
        doc_id: text
        for doc_id, text in extract_synthetic_texts(stages[0]).items()
        if doc_id != JUNK
    }
    assert all(row["text"].strip() for row in stages[1])


def test_deduplication_keeps_one_document_per_group(stages):
    assert set(extract_synthetic_texts(stages[2])) == {ORIGINAL, QUOTED, QUOTING, CLEAN}
    assert len({row["text"] for row in stages[2]}) == len(stages[2])


def test_repeated_passage_is_removed_from_later_document_only(stages):
    before = extract_synthetic_texts(stages[2])
    after = extract_synthetic_texts(stages[3])
    passage = " ".join(before[QUOTED].split(" ")[-60:])

    assert after == before | {QUOTING: before[QUOTING].replace(f"{passage} ", "")}
    assert all(row["n_chars"] == len(row["text"]) > 0 for row in stages[3])


def test_mixing_increases_word_count_by_50_percent(stages):
    before, after = (
        sum(len(row["text"].split()) for row in rows) for rows in stages[3:5]
    )

    assert after == pytest.approx(1.5 * before, rel=0.02)
    assert max(Counter(row["doc_id"] for row in stages[4]).values()) == 2


def test_every_mixed_row_is_tokenized(stages, tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / BPE_FILE))
    texts = {row["doc_id"]: row["text"] for row in stages[4]}
    expected_ids = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }

    mixed_counts, encoded_counts = (
        Counter(row["doc_id"] for row in rows) for rows in stages[4:]
    )
    assert encoded_counts == mixed_counts
    assert all(row["token_ids"] == expected_ids[row["doc_id"]] for row in stages[5])


def test_empty_input_returns_no_rows(spark, sample_dir, tmp_path):
    for filename in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(sample_dir / filename).empty_table(), tmp_path / filename
        )

    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
