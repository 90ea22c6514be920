"""Builders for small test warehouses. Rows are dicts; dates, timestamps and amounts may be strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from weekledger.sources import tables
from weekledger.sources.tables import Table

TABLES_BY_KEYWORD = {
    "facts": tables.FACTS,
    "customers": tables.CUSTOMERS,
    "campaigns": tables.CAMPAIGNS,
    "corrections": tables.CORRECTIONS,
    "segment_changes": tables.SEGMENT_CHANGES,
    "feed": tables.FEED,
    "dump_lines": tables.DUMP_LINES,
    "requests": tables.REPORT_REQUESTS,
}
_TYPES = {
    "bigint": (pa.int64(), int),
    "string": (pa.string(), str),
    "date": (pa.date32(), date.fromisoformat),
    "timestamp_ntz": (pa.timestamp("us"), datetime.fromisoformat),
    "decimal(12,2)": (pa.decimal128(12, 2), Decimal),
}


def fact(
    day,
    revenue=10,
    cost=20,
    datacost=0,
    *,
    customer_id=1,
    campaign_id=1,
    loaded_at="2018-09-24 05:00",
) -> dict:
    return {
        "date": day,
        "customer_id": customer_id,
        "campaign_id": campaign_id,
        "revenue": revenue,
        "cost": cost,
        "datacost": datacost,
        "loaded_at": loaded_at,
    }


def customer(customer_id=1, segment="Segment A", **others) -> dict:
    return {"customer_id": customer_id, "segment": segment, **others}


def correction(change_id, changed_at, fact_row: Mapping, change_type="upsert") -> dict:
    return {
        **fact_row,
        "change_id": change_id,
        "changed_at": changed_at,
        "change_type": change_type,
    }


def numbered_lines(*lines: str) -> list[dict]:
    return [
        {"line_id": line_id, "file_name": "backup.sql", "line": line}
        for line_id, line in enumerate(lines, start=1)
    ]


def append_parquet_file(
    warehouse_dir: Path | str, table: Table, rows: Iterable[Mapping]
) -> None:
    """Write the rows to a new Parquet file in the table's directory."""
    rows, columns = list(rows), {}
    for name, data_type in table.types.items():
        arrow_type, parse = _TYPES[data_type]
        columns[name] = pa.array(
            [None if row.get(name) is None else parse(str(row[name])) for row in rows],
            arrow_type,
        )
    table_dir = Path(warehouse_dir, f"{table.name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_path = table_dir / "_draft"
    pq.write_table(pa.table(columns), temp_path)
    temp_path.rename(table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet")


def write_warehouse(warehouse_dir: Path | str, **rows: Iterable[Mapping]) -> str:
    """Write all tables and return the source path. Tables with no rows passed by keyword are empty."""
    assert rows.keys() <= TABLES_BY_KEYWORD.keys()
    for keyword, table in TABLES_BY_KEYWORD.items():
        append_parquet_file(warehouse_dir, table, rows.get(keyword, ()))
    return str(warehouse_dir)
