import os
from pathlib import Path

import pytest

os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH", "")])

SCHEMA = "doc_id long, text string, lang string, source string, score string, n int, content string, size string"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes documents of (doc_id, text, lang, source), with further columns whose names operators use too."""
    return lambda rows: spark.createDataFrame([(*r, "own", 7, "own", "own") for r in rows], SCHEMA)


@pytest.fixture(scope="session")
def odd(documents):
    """Null, empty, blank and very long texts, ties, repeated rows, a null id and a null source."""
    long = " ".join(f"word{i % 977}x{i}" for i in range(30_000))
    rows = [(1, None, None, "a"), (2, "", "en", None), (3, " \n\t ", "en", "b"), (4, long, "en", "a"), (5, "same text here", "en", "b"), (5, "same text here", "en", "b"), (6, "same text here", None, "b"), (None, "no id at all", "en", "a")]
    return documents(rows)
