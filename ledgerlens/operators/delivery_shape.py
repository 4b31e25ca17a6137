"""Validate a delivery's structure: headers against the manifest, and records against headers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    from_json,
    posexplode,
    regexp_replace,
    when,
)

from ledgerlens.functions.columns import create_small_dataframe
from ledgerlens.functions.records import cell_count, is_blank, split_cells
from ledgerlens.operators import cleaning
from ledgerlens.sources.delivery import Delivery
from ledgerlens.sources.manifest import Source

# Matches the whitespace that Python's ``str.strip`` removes from column names during a load.
_PADDING_PATTERN = r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"


def detect_header_drift(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Compare the headers of a landed delivery with its manifest, without reading any records.

    Each header cell is marked ``decoded`` or ``unmapped``. Manifest codes missing from the header
    are marked ``absent``, and a file with no id column gets one marked ``generated``.
    """
    entry = from_json("entry_json", "file string, columns map<string, string>")
    sources = (
        manifest.filter(col("entry_key").rlike(r"\A[0-9]+\z"))
        .select(
            "entry_key",
            entry["file"].alias("file_name"),
            entry["columns"].alias("columns"),
        )
        .filter("columns IS NOT NULL")
        .join(files, "file_name")
    )
    header_cells = sources.select(
        "entry_key", posexplode(split_cells(col("header_text"))).alias("place", "coded")
    )
    code_mappings = sources.selectExpr(
        "entry_key", "explode(columns) AS (code, name)"
    ).selectExpr("entry_key", "entry_key || '-' || code AS coded", "name")
    origin_sql = "CASE WHEN place IS NULL THEN 'absent' ELSE nvl2(name, 'decoded', 'unmapped') END"
    columns = header_cells.join(code_mappings, ["entry_key", "coded"], "full").select(
        "entry_key",
        expr("place + 1 AS column_no"),
        expr("nvl2(place, coded, NULL) AS raw_header"),
        regexp_replace(coalesce("name", "coded"), _PADDING_PATTERN, "").alias(
            "column_name"
        ),
        expr(origin_sql).alias("origin"),
    )
    generated_columns = (
        columns.groupBy("entry_key")
        .agg(expr("any(column_name = 'id' AND origin <> 'absent') AS has_id"))
        .filter("NOT has_id")
        .selectExpr("entry_key", "'id' AS column_name", "'generated' AS origin")
    )
    all_columns = columns.unionByName(generated_columns, allowMissingColumns=True)
    return all_columns.withColumn("cleaning", _coercion_kind_expr(col("column_name")))


def _coercion_kind_expr(name: Column) -> Column:
    """Build the Column expression equivalent of ``cleaning.get_coercion_kind``."""
    return (
        when(name.isin(*cleaning.FLAG_COLUMNS), "flag")
        .when(name.isin(*cleaning.NUMBER_COLUMNS), "number")
        .when(name.rlike(cleaning.TIME_COLUMN_PATTERN), "time")
        .otherwise("none")
    )


def malformed_records(delivery: Delivery) -> DataFrame:
    """Return non-blank records from all sources whose cell count does not match the header."""
    record_text = col("record_text")
    return (
        _with_expected_cell_count(delivery, delivery.delivered())
        .filter(~is_blank(record_text))
        .withColumn("found_cells", cell_count(record_text))
        .filter("found_cells <> expected_cells")
        .selectExpr(
            "entry_key",
            "record_no",
            "expected_cells",
            "found_cells",
            "if(found_cells < expected_cells, 'too_few', 'too_many') AS problem",
            "record_text",
        )
    )


def get_loadable_sources(delivery: Delivery, *table_names: str) -> list[Source]:
    """Return the sources that a strict load would accept, optionally limited to the given tables."""
    sources = delivery.delivered(*table_names)
    # Cheap pre-filter: only split records with enough commas (quoted or not) to have extra cells.
    has_enough_commas = expr(
        "substring_index(record_text, ',', expected_cells) <> record_text"
    )
    has_extra_cells = has_enough_commas & (
        cell_count(col("record_text")) > col("expected_cells")
    )
    invalid_records = _with_expected_cell_count(delivery, sources).filter(
        has_extra_cells
    )
    rejected_keys = {
        row.entry_key
        for row in invalid_records.select("entry_key").distinct().collect()
    }
    return [source for source in sources if source.key not in rejected_keys]


def _with_expected_cell_count(
    delivery: Delivery, sources: Sequence[Source]
) -> DataFrame:
    expected_counts = create_small_dataframe(
        delivery.spark,
        [(source.key, source.file, len(delivery.header(source))) for source in sources],
        "entry_key string, file_name string, expected_cells int",
    )
    # Small enough to broadcast: one row per manifest entry.
    return delivery.records(*sources).join(broadcast(expected_counts), "file_name")
