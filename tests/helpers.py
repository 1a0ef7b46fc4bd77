"""Writing small raw tables for tests, in the layout the jobs read."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from tests.fixtures import BASE_TIME, SENSOR_SAMPLE, reading_lines_rows, sample_line

SCHEMAS = {
    "reading_lines": pa.schema([("line_seq", pa.int64()), ("arrived_at", pa.timestamp("us", tz="UTC")),
                                ("source", pa.string()), ("line_no", pa.int64()),
                                ("value", pa.string())]),
    "word_lines": pa.schema([("line_id", pa.int64()), ("file", pa.string()),
                             ("line_no", pa.int64()), ("value", pa.string())]),
    "state_ops": pa.schema([("op_seq", pa.int64()), ("sensor", pa.string()), ("op", pa.string()),
                            ("entry_key", pa.string()), ("entry_value", pa.float64()),
                            ("issued_at", pa.timestamp("us", tz="UTC"))]),
    "sensor_temps": pa.schema([("id", pa.string()), ("temp", pa.float64())]),
}


def write_table(folder, name: str, rows: list[tuple], file_name: str | None = None) -> str:
    os.makedirs(folder, exist_ok=True)
    schema = SCHEMAS[name]
    cols = list(zip(*rows)) if rows else [[] for _ in schema]
    table = pa.table({f.name: pa.array(list(c), type=f.type) for f, c in zip(schema, cols)},
                     schema=schema)
    path = os.path.join(str(folder), file_name or f"{name}.parquet")
    pq.write_table(table, path)
    return str(folder)


def write_lines(folder, values, step_ms=1000) -> str:
    return write_table(folder, "reading_lines", reading_lines_rows(values, step_ms=step_ms))


def write_sensor_sample(folder) -> str:
    return write_lines(folder, [sample_line(r) for r in SENSOR_SAMPLE])


def copy_split(spark, src_base: str, name: str, dest, parts: int, order_col: str) -> list[str]:
    """Split table ``name`` into ``parts`` files by ranges of ``order_col``
    (files named ``<name>-<i>.parquet``); returns the file paths in order."""
    table = pq.read_table(f"{src_base}/{name}.parquet").sort_by(order_col)
    os.makedirs(dest, exist_ok=True)
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        p = os.path.join(str(dest), f"{name}-{i:03d}.parquet")
        pq.write_table(chunk, p)
        # file streams take files in modification-time order: land in order
        os.utime(p, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(p)
    return paths


__all__ = ["write_table", "write_lines", "write_sensor_sample", "copy_split", "BASE_TIME"]
