"""Test corpora and helpers. All texts, names, addresses and credentials in these tests are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from svframes.definitions import build_sql_statement
from svframes.llm.jobs import SQL_FOLDER
from svframes.llm.tables import TABLES

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "Two words",
    "  Leading, doubled  and trailing spaces   ",
    "Ünïcödé ÄÖÜ ß İstanbul ΟΔΟΣ Σ ǅ ſ K ﬁ é ́x",
    "漢字かな交じり文 한국어 \U0001f600\U0001f469‍\U0001f4bb \U00020000",
    "nul\x00 unit\x1fseparator next\x85line no\xa0break line end ᠎ 　 ﻿mark �",
    "it's they'RE 1234567890 3.14 ½ ... !!! <s> </s> <unk> <0x41> ▁ ▁▁x",
    "<|endoftext|>glued<|startoftext|> <|ENDOFTEXT|> <|endoftext|",
]

# Column names that collide with the operators' output and intermediate columns.
CLASHING_NAMES = (
    "doc row spans score words length label count key group fingerprint document_key component_id n_words n_tokens "
    "token_ids sanitised contaminated _source"
).split()


def generate_prose(rng: random.Random, n_words: int, vocabulary: int = 300) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    syllables = ["ka", "lo", "mi", "ren", "tu", "sé", "or", "nä"]

    def generate_word() -> str:
        return "".join(
            syllables[int(digit)] for digit in f"{int(vocabulary ** rng.random()):o}"
        )

    return " ".join(
        generate_word() + rng.choices(["", ".", ",", ".\n"], [20, 2, 1, 1])[0]
        for _ in range(n_words)
    )


def make_edge_case_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Build (doc_id, text) rows from the texts and edge cases, plus a duplicate row, a duplicate id and a null id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (1, "another text under a used id"), (None, rows[0][1])]


def _to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from the rows, with extra columns to expose column name collisions."""
    extra_columns = dict.fromkeys(CLASHING_NAMES, F.lit("extra"))
    return (
        spark.createDataFrame(_to_arrow_table(rows, schema))
        .coalesce(2)
        .withColumns(extra_columns)
    )


def write_input_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write input tables as Parquet and return the directory. Missing trailing columns are null."""
    for name, rows in tables.items():
        pq.write_table(
            _to_arrow_table(rows, TABLES[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_input_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def run_reference_sql(job_name: str, data_dir: str) -> list[tuple]:
    """Run the job's reference SQL in DuckDB and return the sorted rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return sort_rows(
            connection.sql(build_sql_statement(job_name, [SQL_FOLDER])).fetchall()
        )


def lowercase_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def span_report(doc_id: int | None, spans: list[tuple], kinds: list[str]) -> tuple:
    """Return the document id, per-kind counts and SHA-256 digest for (kind, start, end) spans."""
    sorted_spans = sorted(spans, key=lambda span: (span[1], kinds.index(span[0])))
    counts = [sum(span[0] == kind for span in spans) for kind in kinds]
    return (
        doc_id,
        *counts,
        sha256(",".join(":".join(map(str, span)) for span in sorted_spans)),
    )
