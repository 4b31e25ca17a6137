"""Write and read CSV exports with options that preserve values on a round trip."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from ledgerlens.functions.cells import null_if_missing_sql
from ledgerlens.functions.columns import sql_name
from ledgerlens.runtime.filesystem import HadoopFolder
from ledgerlens.sources.store import folder_name

# Spark's defaults trim values, escape with backslashes and truncate timestamps to milliseconds.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Multiline CSV is not splittable (one task reads each file), so keep part files small.
ROWS_PER_PART = 1_000_000
_EXPORT_FILE_PATTERN = re.compile(r"part-.*\.csv|\..*\.crc|_.*")


def write_csv(df: DataFrame, location: str, table: str) -> None:
    """Overwrite the export at ``<location>/<table>`` with CSV part files, each with a header.

    Raises ``FileExistsError`` if the folder contains anything but a complete or partial export.
    """
    export_root = HadoopFolder(df.sparkSession, location)
    table_folder = folder_name(table)
    if not all(map(_EXPORT_FILE_PATTERN.fullmatch, export_root.names(table_folder))):
        raise FileExistsError(
            f"{export_root.path(table_folder)} is not a CSV export and was left as it is"
        )
    writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_PART)
    writer.mode("overwrite").csv(export_root.path(table_folder))


def read_csv_export(
    spark: SparkSession, location: str, table: str, schema: StructType | str
) -> DataFrame:
    """Read a CSV export. As in source files, empty strings and missing-value tokens become null."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    df = reader.csv(f"{location}/{folder_name(table)}")
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: expr(null_if_missing_sql(sql_name(name))) for name in string_cols}
    )
