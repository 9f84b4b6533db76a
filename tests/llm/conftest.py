"""Additional fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest

from dimhist.llm.components import EDGES_PER_TASK
from dimhist.llm.edit_duplicates import BLOCK_TEXTS
from dimhist.llm.neighbours import BLOCK_VALUES
from dimhist.llm.repeats import BUCKET_BYTES


@pytest.fixture(scope="session", autouse=True)
def strained_corpus_settings(strained_spark):
    """Lower ``strained_spark`` limits so small corpora need many blocks, buckets and passes."""
    overrides = {
        BUCKET_BYTES: 512,
        BLOCK_VALUES: 400,
        BLOCK_TEXTS: 6,
        EDGES_PER_TASK: 60,
    }
    for setting, value in overrides.items():
        strained_spark.conf.set(setting.name, value)


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> Path:
    return data_root / "sf0.01"
