"""Split raw CSV records into cells.

``from_csv`` does not expose a record's cell count, which is needed to detect malformed records.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    trim,
    when,
)

# Possessive quantifiers avoid a stack overflow on very long cells.
_QUOTED_CELL_PREFIX = r'"[^"]*+(?:""[^"]*+)*+'
_CELL_AND_COMMA = rf'({_QUOTED_CELL_PREFIX}"|[^,]*+),'
_ENDS_INSIDE_QUOTES = (
    rf'\A(?:(?:{_QUOTED_CELL_PREFIX}"|(?!")[^,]*+),)*+{_QUOTED_CELL_PREFIX}\z'
)
_QUOTED_CELL = r'(?s)\A"(.*)"\z'


def is_blank(record: Column) -> Column:
    """Check whether a record is empty or all spaces, and so does not count as a row."""
    return trim(record) == ""


def split_cells(record: Column) -> Column:
    """Split a record into unquoted cells. Most records have no quotes and use a plain split."""

    def unquote(cell: Column) -> Column:
        inner = regexp_replace(cell, _QUOTED_CELL, "$1")
        return when(cell.startswith('"'), regexp_replace(inner, '""', '"')).otherwise(
            cell
        )

    unquoted_cells = transform(_extract_raw_cells(record), unquote)
    return when(record.contains('"'), unquoted_cells).otherwise(split(record, ","))


def cell_count(record: Column) -> Column:
    """Count the cells that ``split_cells`` would return, without the cost of unquoting."""
    cells = when(record.contains('"'), _extract_raw_cells(record)).otherwise(
        split(record, ",")
    )
    return size(cells)


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a record's first line ends in a quoted cell that continues on the next line."""
    return line.contains('"') & line.rlike(_ENDS_INSIDE_QUOTES)


def _extract_raw_cells(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(_CELL_AND_COMMA))
