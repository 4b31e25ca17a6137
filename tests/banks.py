"""Bank test data builders. All names, contact details and corrupted values are synthetic."""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerlens import schemas
from ledgerlens.functions.columns import create_small_dataframe

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    schemas.MONEY_TYPE: pa.decimal128(20, 2),
    schemas.TIMESTAMP_TYPE: pa.timestamp("us"),
}
TABLE_SCHEMAS = {
    f"bank_{name}": schema for name, schema in schemas.BANK_TABLES.items()
} | {
    "load_audit": schemas.LOAD_AUDIT,
    "fraud_reviews": schemas.FRAUD_REVIEWS,
    "source_manifest": schemas.SOURCE_MANIFEST,
    "source_files": schemas.SOURCE_FILES,
    "source_records": schemas.SOURCE_RECORDS,
}
NOW = datetime(2025, 6, 30, 12)
TICK = timedelta(microseconds=1)


def to_arrow_schema(schema: str) -> pa.Schema:
    tokens = schema.split()
    return pa.schema(
        zip(
            tokens[::2],
            (_ARROW_TYPES[type_name.rstrip(",")] for type_name in tokens[1::2]),
        )
    )


def make_df(spark, schema: str, *rows: dict):
    """Create a DataFrame from dict rows, filling omitted columns with null."""
    columns = to_arrow_schema(schema).names
    return create_small_dataframe(
        spark, [[row.get(name) for name in columns] for row in rows], schema
    )


def write_part(data_dir: Path, table: str, rows: list[dict]) -> None:
    """Append one Parquet part file to a table in ``data_dir``."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table]))
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table to ``data_dir``. Tables missing from ``tables`` are written empty."""
    for table in TABLE_SCHEMAS:
        write_part(data_dir, table, tables.get(table, []))
    return str(data_dir)


def to_csv_record(fields) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def make_delivery_tables(
    files: dict[str, tuple[list[str], list[str] | None]],
) -> dict[str, list[dict]]:
    """Build the ``source_`` tables from ``{table: (columns, records)}``; None means a missing file."""
    manifest, headers, records = [], [], []
    for key, (table, (columns, record_texts)) in enumerate(files.items(), start=11):
        column_mapping = {f"{index:02d}": name for index, name in enumerate(columns)}
        entry = {"table": table, "file": f"{key}.csv", "columns": column_mapping}
        manifest.append(
            {"entry_no": key, "entry_key": str(key), "entry_json": json.dumps(entry)}
        )
        if record_texts is not None:
            header = ",".join(f"{key}-{code}" for code in column_mapping)
            headers.append({"file_name": entry["file"], "header_text": header})
        for text in record_texts or ():
            record_no = 3 * len(records)
            records.append(
                {
                    "record_no": record_no,
                    "file_name": entry["file"],
                    "record_text": text,
                }
            )
    return {
        "source_manifest": manifest,
        "source_files": headers,
        "source_records": records[::-1],
    }


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate low-cardinality bank tables that cover ties, duplicates and boundary values."""
    rng = random.Random(seed)

    def sample_nullable(values):
        return None if rng.random() < 0.03 else rng.choice(values)

    def generate_rows(count: int, **column_values) -> list[dict]:
        rows = [
            {name: sample_nullable(values) for name, values in column_values.items()}
            for _ in range(count)
        ]
        rows += rng.sample(rows, count // 10)
        rng.shuffle(rows)
        return rows

    def to_decimals(*values) -> list[Decimal]:
        return [Decimal(str(value)) for value in values]

    # The first timestamp is in New York's daylight-saving gap; the others fall on rule cutoffs.
    base_times = [
        datetime(2025, 3, 9, 2, 30),
        datetime(2024, 10, 3),
        datetime(2025, 1, 1),
    ]
    base_times += [NOW - timedelta(days=90), datetime(2025, 5, 31, 23, 55), NOW]
    offset_seconds = [0, 1, 60, 61, 300, 600, 900, 3600, 4200, 86_400]
    timestamps = [
        base_time + timedelta(seconds=offset) + ticks * TICK
        for base_time in base_times
        for offset in offset_seconds
        for ticks in (-1, 0, 0, 1)
    ]
    user_ids = [*range(1, 60), 2**31]
    card_ids = [*range(100, 190), 5 * 10**9]
    skewed_card_ids = card_ids + [100] * 400 + [101, 102, 103, 104] * 150
    ids = [*range(1500), -(2**31) - 1]
    balances = to_decimals(
        -0.01, 0, 7, 500_000_000, 500_000_000.01, 800_000_000, 800_000_000.01
    )
    amounts = to_decimals(
        -5, 0, 40, 40, 40, 60, 100, 100.01, 14_000_000, 14_000_000.01, 50_000_000
    )
    statuses = ["success"] * 9 + ["failed"] * 4
    statuses += [
        "pending",
        "Pending ",
        "FAILED  ",
        "Success",
        " failed",
        "success\t",
        "",
        "held",
    ]
    tables = {
        "bank_users": generate_rows(
            70,
            id=user_ids,
            name=["Ana", "ana ", "Бек", "NA", 'Lee, "Jo"'],
            email=[" ", "A1@x.example "] + [f"a{n}@x.example" for n in range(90)],
            phone_number=["-", "+1 (5)"] + [f"{n:02d}" for n in range(90)],
            total_balance=balances,
            is_vip=[True, False],
            created_at=timestamps,
        ),
        "bank_cards": generate_rows(
            110,
            id=card_ids + [100, 101, 102, 103] * 2,
            user_id=[*user_ids, 999],
            balance=balances,
            limit_amount=to_decimals(-1, 0, 100, 100, 20_000_000, 10**9),
            is_blocked=[True, False, False, False],
            card_type=["basic", "gold", ""],
            created_at=timestamps,
        ),
        "bank_transactions": generate_rows(
            2500,
            id=ids,
            from_card_id=skewed_card_ids,
            to_card_id=skewed_card_ids,
            amount=amounts,
            status=statuses,
            created_at=timestamps,
            transaction_type=["transfer", "Transfer ", " transfer", "payment"],
            received_at=base_times,
        ),
        "bank_scheduled_payments": generate_rows(
            300,
            id=ids,
            card_id=skewed_card_ids,
            amount=amounts,
            payment_date=timestamps[-60:],
        ),
        "bank_logs": generate_rows(
            4000,
            id=range(9000),
            transaction_id=ids,
            message=["", "ok", "null", "two\nlines", "back\\slash ", "é"],
            created_at=timestamps,
        ),
        "bank_reports": generate_rows(
            12,
            id=range(12),
            report_date=[*base_times, datetime(2020, 1, 1)],
            total_transactions=range(3),
            flagged_transactions=range(3),
            total_amount=amounts,
        ),
        "fraud_reviews": [
            {
                "transaction_id": rng.choice(ids),
                "reviewed_at": rng.choice(timestamps),
                **review,
            }
            for review in generate_rows(500, is_fraud=[True, False, False])
        ],
    }
    audit_rows = generate_rows(
        80,
        source_file=["a.csv", "a.csv ", "b.csv"],
        retrieved_at=timestamps,
        total_rows=[0, 49, 50, 100, 101],
        errors=[0, 0, 1, 2],
    )
    tables["load_audit"] = [
        row | {"retrieve_id": 70_000 * n} for n, row in enumerate(audit_rows)
    ]
    return tables | _make_edge_case_delivery(rng, tables)


def _make_edge_case_delivery(
    rng: random.Random, tables: dict[str, list[dict]]
) -> dict[str, list[dict]]:
    """Serialize bank rows as CSV, injecting corrupted fields and truncated or blank records."""
    dirty_values = [
        "",
        "NA",
        " NA",
        "007",
        "7.0",
        " 7 ",
        "7.5",
        "K7",
        "1,000.00",
        "inf",
        "12d",
        "1.005",
    ]
    dirty_values += ["-0.004", "2.5e+06", "1e18", "no", "0.0", "FALSE"]
    dirty_values += ["2025-02-30", "5/6/2025", "13/6/2025"]
    dirty_values += [
        "09.03.2025 02:30",
        "2025-07-31T10:00:00.5+05:00",
        "2025-07-31 10:00",
        'a "b"\nc',
    ]

    def make_record(row: dict, columns: list[str]) -> str:
        fields = [
            rng.choice(dirty_values) if rng.random() < 0.15 else row[name]
            for name in columns
        ]
        return rng.choice(
            [to_csv_record(fields)] * 18 + [to_csv_record(fields[:2]), "  "]
        )

    files = {}
    for table, schema in schemas.BANK_TABLES.items():
        columns = to_arrow_schema(schema).names[table == "logs" :]
        files[table] = (
            columns,
            [make_record(row, columns) for row in tables[f"bank_{table}"][10:400]],
        )
    return make_delivery_tables(
        files
        | {
            "absent": (["id"], None),
            "overlong": (["id", "amount"], ["1,2", "1,2,"]),
            "bare": (["amount", "closed_at"], []),
        }
    )
