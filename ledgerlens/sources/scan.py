"""Read a CSV file into a DataFrame without a manifest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ledgerlens.errors import SourceError
from ledgerlens.functions.cells import to_type
from ledgerlens.functions.columns import conform_to_schema, quoted_col, sql_name
from ledgerlens.functions.records import cell_count
from ledgerlens.operators.cleaning import (
    PROVENANCE_COLUMNS,
    parse_records,
    deduplicate_names,
)
from ledgerlens.operators.inference import with_inferred_types
from ledgerlens.sources.csv_file import read_csv_file


def scan_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a CSV file or folder of part files with a header, using a DDL ``schema`` or inference.

    Missing-value tokens become null, blank records are skipped and short records are padded. A
    record with too many cells raises ``SourceError``. Values that cannot be cast to their declared
    type become null.
    """
    file = read_csv_file(spark, path)
    malformed_count = file.records.filter(
        cell_count(col("record_text")) > len(file.header)
    ).count()
    if malformed_count:
        raise SourceError(f"too many cells in {malformed_count} record(s) of {path}")
    parsed_df = parse_records(file.records, deduplicate_names(file.header)).drop(
        *PROVENANCE_COLUMNS
    )
    if not schema:
        return with_inferred_types(parsed_df)
    fields = StructType.fromDDL(schema)
    string_df = conform_to_schema(
        parsed_df, ", ".join(f"{sql_name(name)} string" for name in fields.names)
    )
    return string_df.withColumns(
        {f.name: to_type(quoted_col(f.name), f.dataType) for f in fields}
    )
