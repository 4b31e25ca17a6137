"""Parse numbers, booleans and timestamps from CSV cells.

Each parser operates on a single cell and returns null for unparseable text, even in ANSI mode.
A regex guards each cast, because Spark's casts are too permissive (``12d``, ``2025``,
``today``) and signal failure with exceptions, which are slow.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from ledgerlens.functions.columns import sql_text
from ledgerlens.schemas import MONEY_TYPE, TIMESTAMP_TYPE

# Strings treated as null, matching the default NA values in pandas.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def _full_match_pattern(pattern: str) -> str:
    """Anchor ``pattern``, allowing surrounding spaces. ``$`` would accept a trailing newline."""
    return rf"\A *+(?:{pattern}) *+\z"


_DIGITS = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_EXPONENT = r"(?:[eE]([+-]?\d++))?"
_NUMBER = _full_match_pattern(_DIGITS + _EXPONENT)
_NUMBER_WITH_SMALL_EXPONENT = _full_match_pattern(_DIGITS + r"(?:[eE][+-]?\d{1,3})?")
_ZERO = _full_match_pattern(rf"[+-]?(?:0++\.?0*+|\.0++){_EXPONENT}")
_INTEGER = _full_match_pattern(r"[+-]?0*\d{1,18}+")
_BOOLEAN = _full_match_pattern("(?i:true|false)")
_FALSE = f"{_full_match_pattern('(?i:false)')}|{_ZERO}"

# Holds any magnitude below 10^18 to 20 decimal places. The next two patterns prevent digits
# beyond that scale from rounding a fractional value to an integer.
_WIDE_DECIMAL = "decimal(38,20)"
_WITHIN_PRECISION = r"\A(?![^1-9]*+[1-9][\d.]{19}[0.]*+[1-9])"
_ROUNDING_NINE = r"(?<=[1-9][\d.]{19})9"
_NONZERO_WHOLE_NUMBER = r"\A(-?[1-9]\d*+)\.0++\z"


def null_if_missing_sql(cell: str) -> str:
    """Build SQL that returns the SQL expression ``cell``, or null if it is in ``NULL_TOKENS``."""
    tokens = ", ".join(map(sql_text, NULL_TOKENS))
    return f"CASE WHEN {cell} NOT IN ({tokens}) THEN {cell} END"


def to_number(cell: Column, decimal_type: str = _WIDE_DECIMAL) -> Column:
    """Parse plain or scientific notation, rounding half away from zero to the type's scale."""
    return coalesce(
        _sanitize_number_text(cell).try_cast(decimal_type), when(cell.rlike(_ZERO), 0)
    )


def _sanitize_number_text(cell: Column) -> Column:
    """Return a numeric string that is safe to cast, or null.

    Casting expands the exponent into zeros. Exponents that exceed the cell length plus the maximum
    decimal precision are handled here instead: underflow becomes zero and overflow becomes null.
    """
    exponent_ratio = regexp_extract(cell, _NUMBER, 1).try_cast("double") / (
        length(cell) + 38
    )
    bounded_text = when(exponent_ratio < -1, "0").when(exponent_ratio <= 1, cell)
    return when(cell.rlike(_NUMBER_WITH_SMALL_EXPONENT), cell).when(
        cell.rlike(_NUMBER), bounded_text
    )


def to_money(cell: Column) -> Column:
    return to_number(cell, MONEY_TYPE)


def to_count(cell: Column) -> Column:
    """Parse a number and truncate it to an integer."""
    return to_number(regexp_replace(cell, _ROUNDING_NINE, "0")).cast("bigint")


def is_integer_text(cell: Column) -> Column:
    """Check whether the cell is an integer written as digits with an optional sign."""
    return cell.rlike(_INTEGER)


def to_whole_number(cell: Column) -> Column:
    """Parse a number whose fractional part is zero, such as ``7``, ``007``, ``7.0`` or ``7e0``."""
    number = when(
        cell.rlike(_WITHIN_PRECISION),
        _sanitize_number_text(cell).try_cast(_WIDE_DECIMAL),
    )
    # Each reference to `number` is compiled separately, so one regex both validates and extracts.
    digits = regexp_extract(number.cast("string"), _NONZERO_WHOLE_NUMBER, 1)
    integer_text = (
        when(is_integer_text(cell), cell).when(cell.rlike(_ZERO), "0").otherwise(digits)
    )
    return integer_text.try_cast("bigint")


def is_boolean_text(cell: Column) -> Column:
    return cell.rlike(_BOOLEAN)


def to_flag(cell: Column, missing_as: bool | None = True) -> Column:
    """Parse a boolean. Only zero and the word ``false`` are false, so even ``no`` is true."""
    return coalesce(~cell.rlike(_FALSE), lit(missing_as))


@dataclass(frozen=True)
class TimestampFormat:
    """A timestamp regex with an optional template that rewrites its groups as an ISO string.

    Casting an ISO string avoids time zone conversion. ``try_to_timestamp`` would parse in the
    session time zone and shift timestamps that fall in a daylight-saving gap.
    """

    name: str
    pattern: str
    iso_template: str | None = None

    def read(self, cell: Column) -> Column:
        pattern = _full_match_pattern(self.pattern)
        iso_text = (
            regexp_replace(cell, pattern, self.iso_template)
            if self.iso_template
            else cell
        )
        return when(cell.rlike(pattern), iso_text.try_cast(TIMESTAMP_TYPE))


_YEAR = r"(?!0000)\d{4}"
# A time zone suffix after the seconds is dropped, not converted.
_SECONDS = r":\d\d(?:\.\d{1,6}+)?+(?:Z|[+-]\d\d:\d\d)?+"
ISO = TimestampFormat("iso", rf"{_YEAR}-\d\d-\d\d(?:[ T]\d\d:\d\d(?:{_SECONDS})?+)?+")
MONTH_FIRST = TimestampFormat("month_first", rf"(\d\d?)/(\d\d?)/({_YEAR})", "$3-$1-$2")
DAY_FIRST = TimestampFormat(
    "day_first", rf"(\d\d)\.(\d\d)\.({_YEAR}) (\d\d:\d\d)", "$3-$2-$1 $4"
)
LOCAL_TIMESTAMP_FORMATS = (ISO, MONTH_FIRST, DAY_FIRST)


def to_time(cell: Column, forms: Sequence[TimestampFormat] = (ISO,)) -> Column:
    """Parse the cell with the first format in ``forms`` that yields a valid timestamp."""
    return coalesce(*[fmt.read(cell) for fmt in forms])


def to_type(cell: Column, data_type: DataType) -> Column:
    """Convert the cell to ``data_type`` using the parser for that type."""
    if isinstance(data_type, IntegralType):
        # 19-digit integers exceed the other parsers' range but may still fit in 64 bits.
        bigint_value = when(
            cell.rlike(_full_match_pattern(r"[+-]?\d++")), cell
        ).try_cast("bigint")
        cell = coalesce(bigint_value, to_whole_number(cell))
    elif isinstance(data_type, DecimalType):
        cell = to_number(cell, data_type.simpleString())
    elif isinstance(data_type, FractionalType):
        cell = when(cell.rlike(_NUMBER), cell)
    elif isinstance(data_type, BooleanType):
        cell = to_flag(cell, missing_as=None)
    elif isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        cell = to_time(cell)
    return cell.try_cast(data_type)
