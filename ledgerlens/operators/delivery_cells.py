"""Cell-level profiling of all sources: inferred types, timestamp formats and coercion losses.

Records are unpivoted to one row per cell, so a single scan covers all sources regardless of schema.
Sources that a strict load would reject are skipped.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnotnull,
    when,
)

from ledgerlens.functions import cells
from ledgerlens.functions.columns import create_small_dataframe
from ledgerlens.functions.records import is_blank, split_cells
from ledgerlens.operators.cleaning import get_coercion_kind
from ledgerlens.operators.delivery_shape import get_loadable_sources
from ledgerlens.operators.inference import inferred_type
from ledgerlens.sources.delivery import Delivery

_COLUMN_METADATA_SCHEMA = """
    column_id int, entry_key string, column_no int, column_name string, cleaning string,
    local_times boolean"""


def infer_source_schema(delivery: Delivery) -> DataFrame:
    """Return the inferred type and the present and missing cell counts for each source column."""
    metadata, values = _columns_and_cells(delivery, lambda name, kind: True)
    stats = values.groupBy("column_id").agg(
        inferred_type(col("cell"), col("column_name")).alias("inferred_type"),
        count("cell").alias("present_cells"),
        expr("count_if(cell IS NULL) AS missing_cells"),
    )
    report = metadata.join(stats, "column_id", "left").drop(
        "column_id", "local_times", "cleaning"
    )
    return report.fillna(
        {"inferred_type": "empty", "present_cells": 0, "missing_cells": 0}
    )


def count_coercion_losses(delivery: Delivery) -> DataFrame:
    """Count the cells that coercion would silently replace, per flag, numeric and timestamp column."""
    metadata, values = _columns_and_cells(delivery, lambda name, kind: kind != "none")
    cell = col("cell")
    coercion_kind = col("cleaning")
    local_time = cells.to_time(cell, cells.LOCAL_TIMESTAMP_FORMATS)
    parsed_time = when(col("local_times"), local_time).otherwise(cells.to_time(cell))
    is_parseable = (
        when(coercion_kind == "time", parsed_time.isNotNull())
        .when((coercion_kind == "flag") & cells.is_boolean_text(cell), True)
        .otherwise(cells.to_number(cell).isNotNull())
    )
    # Partial aggregation collapses a column's valid and missing cells into one group before the shuffle.
    value_counts = values.groupBy(
        "column_id", when(~is_parseable, cell).alias("bad")
    ).agg(count("*").alias("records"), count("cell").alias("present"))
    stats = value_counts.groupBy("column_id").agg(
        expr("sum(records) AS total_rows"),
        expr("sum(records - present) AS missing_cells"),
        expr("sum(records) FILTER (WHERE bad IS NOT NULL) AS bad_cells"),
        expr("min(nvl2(bad, struct(-records, bad), NULL)).bad AS commonest_bad"),
    )
    report = metadata.join(stats, "column_id", "left").drop(
        "column_id", "local_times", "column_no"
    )
    return report.fillna(0, ["total_rows", "missing_cells", "bad_cells"])


def parse_time_cells(
    delivery: Delivery,
    formats: Sequence[cells.TimestampFormat] = cells.LOCAL_TIMESTAMP_FORMATS,
    exclude: Collection[str] = (),
) -> DataFrame:
    """Return the parsed value and matching format for every cell in the timestamp columns."""
    _, values = _columns_and_cells(
        delivery, lambda name, kind: kind == "time" and name not in exclude
    )
    formats_by_column = {f"_as_{fmt.name}": fmt for fmt in formats}
    format_matches = [
        when(isnotnull(name), fmt.name) for name, fmt in formats_by_column.items()
    ]
    return values.withColumns(
        {name: fmt.read(col("cell")) for name, fmt in formats_by_column.items()}
    ).select(
        "entry_key",
        "record_no",
        "column_name",
        coalesce(*formats_by_column).alias("parsed_at"),
        coalesce(*format_matches, expr("if(cell IS NULL, 'missing', 'bad')")).alias(
            "form"
        ),
    )


def _columns_and_cells(
    delivery: Delivery, wanted: Callable[[str, str], bool]
) -> tuple[DataFrame, DataFrame]:
    """Return metadata for the ``wanted`` columns and their unpivoted ``record_no``/``cell`` rows."""
    sources = get_loadable_sources(delivery)
    metadata_rows = []
    metadata_by_file = {source.file: [] for source in sources}
    for source in sources:
        for position, name in enumerate(
            source.column_names(delivery.header(source)), start=1
        ):
            kind = get_coercion_kind(name, source.not_times)
            if wanted(name, kind):
                row = (
                    len(metadata_rows),
                    source.key,
                    position,
                    name,
                    kind,
                    source.local_times,
                )
                metadata_rows.append(row)
                metadata_by_file[source.file].append(row)

    # Small enough to broadcast: one row per file in the manifest.
    file_layouts = create_small_dataframe(
        delivery.spark,
        metadata_by_file.items(),
        f"file_name string, columns array<struct<{_COLUMN_METADATA_SCHEMA}>>",
    )
    record_text = col("record_text")
    values = (
        delivery.records(*sources)
        .filter(~is_blank(record_text))
        .withColumn("cells", split_cells(record_text))
        .join(broadcast(file_layouts), "file_name")
        .select("record_no", "cells", inline("columns"))
        .withColumn(
            "cell", expr(cells.null_if_missing_sql("get(cells, column_no - 1)"))
        )
    )
    return (
        create_small_dataframe(delivery.spark, metadata_rows, _COLUMN_METADATA_SCHEMA),
        values,
    )
