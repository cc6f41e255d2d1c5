"""Fixtures for small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import os

import pytest

from foldwise.llm.corpus import TOKENIZER_MODEL_FILE
from foldwise.llm.piece_vocabulary import Vocabulary
from foldwise.sources.outputs import create_summary_df
from tests.llm.plain import random_text

# Names that collide with the operators' internal columns, plus one that requires quoting in SQL.
CONFLICTING_COLUMN_NAMES = [
    "row_key",
    "_row_key",
    "_computed",
    "_spans",
    "hash",
    "salt",
    "document",
    "group",
    "kept",
    "a.b",
]


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple[int | None, str | None]]:
    passage = random_text(0, 120)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, f"{random_text(1, 50)}\n{passage}"),
        (5, f"{passage}  {random_text(2, 60)}"),
        (6, random_text(3, 90)),
        (6, random_text(3, 90)),
        (7, random_text(4, 40)),
        (7, random_text(5, 40)),
        (None, random_text(6, 100)),
        (None, random_text(7, 100)),
        (8, random_text(7, 100)),
        (-9, "𠮷 \0 ▁ <s> \xa0"),
        (2**62, random_text(8, 200_000)),
        (10, "tick " * 3_000),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """Return edge-case documents: null, empty and long texts, null and duplicate IDs, a duplicate row, extra columns."""
    extra_columns_ddl = "".join(
        f", `{name}` string" for name in CONFLICTING_COLUMN_NAMES
    )
    rows = [(*row, {"a": 1}, *CONFLICTING_COLUMN_NAMES) for row in odd_rows]
    return create_summary_df(
        spark,
        rows,
        f"doc_id long, text string, tags map<string, int>{extra_columns_ddl}",
    ).coalesce(3)


@pytest.fixture(scope="session")
def docs_of(spark):
    """Return a factory that builds a documents DataFrame from texts, with IDs starting at 0."""
    return lambda texts: create_summary_df(
        spark, enumerate(texts), "doc_id long, text string"
    ).coalesce(4)


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_MODEL_FILE)
    )
