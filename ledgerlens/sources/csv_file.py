"""Read a CSV file of any size, or a folder of part files, as a header and numbered records.

In multiline mode, Spark's CSV reader uses a single task per file. It also preserves neither record
order nor raw text. This module reads lines instead, so file splits are processed in parallel, and
then reassembles the few multiline records. Any mix of LF, CR and CRLF line endings is supported.
"""

import csv
import io
import re
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    explode,
    expr,
    instr,
    length,
    lit,
    regexp_extract_all,
    rtrim,
    shiftright,
    struct,
    when,
)

from ledgerlens.errors import SourceError
from ledgerlens.functions.columns import create_small_dataframe
from ledgerlens.functions.records import ends_inside_quotes, is_blank, split_cells
from ledgerlens.operators.joins import skew_aware_join
from ledgerlens.operators.ordered import running_max, running_total
from ledgerlens.runtime.filesystem import read_first_bytes
from ledgerlens.runtime.scratch import Scratch

# Line numbers pack the block's position in the source into the high bits and the line's position
# within its task into the low bits.
_BLOCK_BITS, _LINE_BITS = 30, 33
_TERMINATED_LINE_PATTERN = r"[^\r\n]*+(?:\r\n?|\n)"


@dataclass(frozen=True)
class CsvFile:
    """A CSV source's header fields and its data records (``record_no``, ``record_text``).

    Record numbers always reflect file order. Unless the records are materialized (``is_landed``),
    the numbers can differ between jobs, because Spark may split the file differently.
    """

    header: list[str]
    records: DataFrame
    is_landed: bool

    def landed(self) -> "CsvFile":
        """Return the same records materialized in scratch storage, so their numbers are stable."""
        if self.is_landed:
            return self
        scratch = Scratch(self.records.sparkSession, "csv-records")
        return CsvFile(self.header, scratch.keep(self.records), is_landed=True)


def parse_header(header_text: str) -> list[str]:
    return next(csv.reader(io.StringIO(header_text, newline="")), None) or [""]


def read_csv_file(spark: SparkSession, path: str) -> CsvFile:
    """Scan a CSV source eagerly, so any ``SourceError`` is raised here rather than during a write.

    ``path`` is a literal path, not a glob. Part files in a folder must share the same header and
    are ordered by file name. Blank records are skipped.
    """
    try:
        return _read(spark, path)
    except (PySparkException, Py4JJavaError) as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        raise SourceError(f"file is unreadable: {path}") from error


def _read(spark: SparkSession, path: str) -> CsvFile:
    text = col("text")
    first_line = F.min(struct("record_no", "text"))
    lines_df = _read_lines(spark, path).filter(~is_blank(text))
    if (first_row := lines_df.select("text").first()) is None:
        raise SourceError(f"file has no header: {path}")
    lines_df = _number_lines(lines_df, path)
    is_header = text == first_row.text
    has_multiline_records, has_unambiguous_headers = (
        lines_df.groupBy("part")
        .agg(
            bool_or(ends_inside_quotes(text)).alias("spans_lines"),
            (F.max(when(is_header, col("record_no"))) == F.min("record_no")).alias(
                "plain"
            ),
        )
        .selectExpr("bool_or(spans_lines)", "every(plain IS TRUE)")
        .first()
    )
    if has_unambiguous_headers and not has_multiline_records:
        # Fast path: each line is a record and headers can be matched by text, so don't materialize.
        return CsvFile(
            parse_header(first_row.text),
            _as_records(lines_df.filter(~is_header)),
            False,
        )

    scratch = Scratch(spark, "csv-lines")
    if has_multiline_records:
        lines_df = scratch.keep(
            _number_lines(_read_lines_with_endings(spark, path), path)
        )
        records_df = _merge_multiline_records(lines_df, scratch, path).filter(
            ~is_blank(text)
        )
    else:
        records_df = scratch.keep(lines_df)
    headers_df = scratch.keep(
        records_df.groupBy("part").agg(first_line.alias("header"))
    )
    distinct_headers = (
        headers_df.select(split_cells(col("header.text"))).distinct().take(2)
    )
    if len(distinct_headers) > 1:
        raise SourceError(f"headers differ: {path}")
    header_positions_df = headers_df.selectExpr("part", "header.record_no AS header_no")
    data_df = skew_aware_join(records_df, header_positions_df, "part").filter(
        "record_no > header_no"
    )
    return CsvFile(distinct_headers[0][0], _as_records(data_df), True)


def _as_records(lines_df: DataFrame) -> DataFrame:
    return lines_df.selectExpr("record_no", "text AS record_text")


def _read_lines(
    spark: SparkSession, path: str, separator: str | None = None
) -> DataFrame:
    """Read each line's ``text`` and file metadata (``origin``).

    Lines are split on ``separator`` if given, otherwise on any line ending.
    """
    try:
        lines_df = spark.read.text(
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path), lineSep=separator
        )
    except AnalysisException as error:
        raise SourceError(f"file not found: {path}") from error
    return lines_df.selectExpr("_metadata AS origin", "value AS text")


def _read_lines_with_endings(spark: SparkSession, path: str) -> DataFrame:
    """Like ``_read_lines``, but preserve line endings, which are data inside a quoted field.

    Spark splits on the line ending inferred from a sample; any others are split afterwards.
    """
    file_heads = (
        read_first_bytes(spark, file) for file in _read_lines(spark, path).inputFiles()
    )
    sample = next((head for head in file_heads if re.search(b"[\r\n]", head)), b"")
    bare_cr_count = sample.count(b"\r") - sample.count(b"\r\n")
    separator = "\r" if bare_cr_count > sample.count(b"\n") else "\n"
    text = col("text")
    terminated_text = concat(text, lit(separator))
    has_other_ending = text.contains("\n") | instr(text, "\r").between(
        1, length(text) - 1
    )
    lines = when(
        has_other_ending,
        regexp_extract_all(terminated_text, lit(_TERMINATED_LINE_PATTERN), 0),
    )
    lines = lines.otherwise(array(terminated_text))
    return _read_lines(spark, path, separator).withColumn("text", explode(lines))


def _number_lines(lines_df: DataFrame, path: str) -> DataFrame:
    """Number the lines in file order, returning ``part``, ``record_no`` and ``text``."""
    file_names = sorted(file.rpartition("/")[2] for file in lines_df.inputFiles())
    if len(set(file_names)) < len(file_names):
        raise SourceError(f"the parts of a folder must have distinct names: {path}")
    blocks_per_file = 2**_BLOCK_BITS // max(len(file_names), 1)
    positions_df = lines_df.selectExpr(
        "origin.file_name",
        f"bigint(origin.file_block_start / origin.file_size * {blocks_per_file}) AS block",
        f"monotonically_increasing_id() & {2**_LINE_BITS - 1} AS line",
        "text",
    )
    parts_df = create_small_dataframe(
        lines_df.sparkSession, enumerate(file_names), "part long, file_name string"
    )
    record_no_sql = (
        f"shiftleft(part * {blocks_per_file} + block, {_LINE_BITS}) + line AS record_no"
    )
    return positions_df.join(parts_df, "file_name").selectExpr(
        "part", record_no_sql, "text"
    )


def _file_order_args() -> dict:
    return {
        "keys": ["part"],
        "order": ["record_no"],
        "chunk": shiftright("record_no", 18),
    }


def _find_multiline_boundaries(lines_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the ``record_no`` of each line that starts or ends a multiline record.

    Each line's final quote state is evaluated for both initial states: outside and inside quotes.
    If the results agree, the line resets the state regardless of earlier lines. Otherwise it
    preserves or toggles the state. The current state is therefore the parity of the number of lines
    that end inside quotes when started outside, counted from the most recent reset line.
    """
    text = col("text")
    quote_states_df = scratch.keep(
        lines_df.filter(text.contains('"')).select(
            "part",
            "record_no",
            ends_inside_quotes(text).cast("int").alias("if_outside"),
            ends_inside_quotes(concat(lit('"'), text)).cast("int").alias("if_inside"),
        )
    )
    flip_counts_df = running_total(
        quote_states_df, "flips", col("if_outside"), **_file_order_args()
    )
    flips_before_reset = expr("if(if_outside = if_inside, flips - if_outside, NULL)")
    reset_offsets_df = running_max(
        flip_counts_df,
        "forgotten",
        flips_before_reset,
        **_file_order_args(),
        before_only=True,
    )
    starts_in_quotes_sql = "(flips - if_outside - zeroifnull(forgotten)) % 2 = 1"
    boundaries_df = reset_offsets_df.filter(
        f"if({starts_in_quotes_sql}, if_inside = 0, if_outside = 1)"
    )
    boundaries_df = scratch.keep(boundaries_df.selectExpr("record_no", "1 AS turns"))
    scratch.release(quote_states_df)
    return boundaries_df


def _merge_multiline_records(
    lines_df: DataFrame, scratch: Scratch, path: str
) -> DataFrame:
    """Reassemble multiline records and strip trailing line endings from all records.

    Boundary lines alternately start and end a multiline record, so their running count identifies
    which multiline record, if any, each line belongs to.
    """
    boundaries_df = _find_multiline_boundaries(lines_df, scratch)
    flagged_df = skew_aware_join(lines_df, boundaries_df, "record_no", "left").fillna(
        {"turns": 0}
    )
    boundary_counts_df = running_total(
        flagged_df, "turns_so_far", col("turns"), **_file_order_args()
    )
    span_id_sql = (
        "CASE WHEN turns = 1 OR turns_so_far % 2 = 1 THEN (turns_so_far + 1) div 2 END"
    )
    spans_df, metrics = scratch.measure(
        boundary_counts_df.withColumn("span", expr(span_id_sql)),
        left_open=F.sum(expr("turns * if(turns_so_far % 2 = 1, 1, -1)")),
    )
    scratch.release(lines_df, boundaries_df)
    if metrics["left_open"]:
        raise SourceError(f"unbalanced quotes: {path}")

    sorted_lines_sql = "sort_array(collect_list(struct(record_no, text))).text"
    multiline_df = (
        spans_df.filter("span IS NOT NULL")
        .groupBy("part", "span")
        .agg(
            F.min("record_no").alias("record_no"),
            expr(f"array_join({sorted_lines_sql}, '') AS text"),
        )
    )
    records_df = (
        spans_df.filter("span IS NULL")
        .select(lines_df.columns)
        .unionByName(multiline_df.drop("span"))
    )
    return records_df.withColumn("text", rtrim("text", lit("\r\n")))
