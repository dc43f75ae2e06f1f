import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(autouse=True)
def few_partitions(configure):
    """Use enough partitions to spread rows across tasks without the overhead of many tiny ones."""
    configure(
        {"spark.sql.shuffle.partitions": 3, "spark.sql.leafNodeDefaultParallelism": 2}
    )
