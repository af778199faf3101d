"""Builders for small test input tables. All names, sequences and malformed values are synthetic."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from svframes.schemas import get_table_columns

START = datetime(2024, 3, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
    "array<bigint>": pa.list_(pa.int64()),
}


def write_input_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append the given rows to each named table in ``data_dir`` as a new Parquet file. Omitted columns are null."""
    for name, rows in tables.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[data_type])
                for column, data_type in get_table_columns(name)
            ]
        )
        path = data_dir / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), path / f"{uuid.uuid4().hex}.parquet"
        )
    return str(data_dir)


def call(call_id: int, pos: int = 1000, size: int | None = 500, **overrides) -> dict:
    """Build an SV call row, defaulting to a homozygous Manta deletion with filter status PASS."""
    defaults = {
        "call_id": call_id,
        "sample_name": "A",
        "call_set": "manta",
        "chrom": "I",
        "pos": pos,
        "end_pos": None if size is None else pos + size,
        "svlen": None if size is None else [-size],
        "ref_allele": "N",
        "alt_allele": "<DEL>",
        "svtype": "DEL",
        "filter_status": "PASS",
        "gt": "1/1",
        "called_at": START,
    }
    return defaults | overrides


def bed(bed_id: int, start_pos: int = 100, **overrides) -> dict:
    """Build a BED row, defaulting to a homozygous intergenic deletion."""
    defaults = {
        "bed_id": bed_id,
        "chrom": "I",
        "start_pos": start_pos,
        "end_pos": start_pos + 50,
        "svtype": "DEL",
        "svtype_caller": "DEL",
        "caller_label": "A_manta",
        "gt": "1/1",
        "impact": "",
        "transcript": "",
        "gene_id": "",
    }
    return defaults | overrides


def feature(
    feature_id: int,
    track: str,
    start_pos: int,
    end_pos: int,
    payload: str | None,
    chrom: str = "I",
) -> dict:
    return dict(
        feature_id=feature_id,
        track=track,
        chrom=chrom,
        start_pos=start_pos,
        end_pos=end_pos,
        payload=payload,
    )


def make_match(
    strain1: str, strain2: str, start_pos: int, stop_pos: int, chrom: str = "I"
) -> dict:
    return dict(
        strain1=strain1,
        strain2=strain2,
        chrom=chrom,
        start_pos=start_pos,
        stop_pos=stop_pos,
    )


def make_hit(
    query_key: str,
    bit_score: int,
    repeat_name: str | None,
    repeat_class: str | None,
    **overrides,
) -> dict:
    hit = dict(
        query_key=query_key,
        bit_score=bit_score,
        repeat_name=repeat_name,
        repeat_class=repeat_class,
    )
    return (
        {"chunk_file": "chunk.out", "query_match_start": 1, "query_match_end": 9}
        | hit
        | overrides
    )


def make_text_file_rows(file_name: str, file_kind: str, lines: list[str]) -> list[dict]:
    return [
        dict(file_name=file_name, file_kind=file_kind, line_no=line_no, line_text=line)
        for line_no, line in enumerate(lines, 1)
    ]
