"""Helpers for building small test corpora. All text in this module and the tests in this directory is synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.rows import make_df
from zonecast.llm.tokens import DEFAULT_VOCABULARY

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "found",
    "count",
    "kept",
    "score",
    "spans",
    "words",
    "start",
    "digest",
    "section",
    "_rank",
    "_salt",
)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("other") for name in CONFLICTING_COLUMNS})


def make_documents_df(rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) rows, with extra columns to catch name collisions."""
    return with_conflicting_columns(make_df("doc_id long, text string", rows))


def random_words(
    n_words: int,
    seed: object,
    syllables: str = "ba de fi go ku la me ni po ru sa te vi wo zu",
) -> list[str]:
    rng = random.Random(str(seed))
    choices = syllables.split()
    return ["".join(rng.choices(choices, k=rng.randint(2, 4))) for _ in range(n_words)]


def text_of(*parts: Iterable[str]) -> str:
    return " ".join(word for part in parts for word in part)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def read_parquet_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def run_reference_sql(data_dir: str, sql: str) -> pa.Table:
    conn = duckdb.connect()
    for name in ("documents", "benchmark"):
        conn.sql(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    return conn.sql(sql).to_arrow_table()


def vocabulary_file(name: str = DEFAULT_VOCABULARY) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(vocabulary_file(name)))


def token_ids(text: str | None, name: str = DEFAULT_VOCABULARY) -> list[int]:
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def decode_tokens(ids: Iterable[int]) -> str:
    return _tokenizer(DEFAULT_VOCABULARY).decode(list(ids))
