"""Prepared corpus files: headerless ``"space separated stems",label`` lines.

Parsing follows the classic rule for these files: split the line at *every*
comma; the first field without its double quotes is the text and the second,
trimmed, is the label. Only labels 0 and 1 are accepted; everything else goes
to a quarantine with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.versions import newest_version, next_version

# A field made only of characters at or below U+0020 (or nothing).
_BLANK = r"^[\x00-\x20]*$"
# Characters at or below U+0020 at either end of a field.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+$"
# A plain decimal number such as 1, 0, 1.0, .5 or +1.
_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``comments``, ``label`` and ``reason`` to a table of raw lines.

    ``reason`` is null for a valid line, else the first of ``blank``,
    ``no_label`` or ``bad_label`` that applies.
    """
    line = F.col(line_col)
    fields = F.split(line, ",", -1)
    raw_label = F.regexp_replace(F.get(fields, 1), _EDGE_CONTROL, "")
    numeric = F.when(raw_label.rlike(_DECIMAL), raw_label.try_cast("double"))
    reason = (
        F.when(line.rlike(_BLANK), F.lit("blank"))
        .when(~line.contains(","), F.lit("no_label"))
        .when(~numeric.isin(0.0, 1.0) | numeric.isNull(), F.lit("bad_label"))
    )
    return lines.select(
        "*",
        F.regexp_replace(F.get(fields, 0), '"', "").alias("comments"),
        F.when(reason.isNull(), numeric).alias("label"),
        reason.alias("reason"),
    )


def labelled_rows(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Valid lines with their text (``comments``) and numeric ``label``."""
    keep = keep if keep is not None else ["line_id", "file_name", "line_no"]
    return (
        parse_lines(lines)
        .where(F.col("reason").isNull())
        .select(*keep, "comments", F.col("label").cast("double").alias("label"))
    )


def rejected_rows(lines: DataFrame) -> DataFrame:
    """Lines that do not parse, unchanged, with the reason."""
    return (
        parse_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("line_id", "file_name", "line_no", "line", "reason")
    )


def render_line(comments: Column, label: Column) -> Column:
    """``"comments",1`` or ``"comments",0``: text always quoted, label never.

    Cleaned text holds only a-z and spaces; any double quote in other text is
    doubled so the line stays a valid CSV record."""
    quoted = F.regexp_replace(comments, '"', '""')
    flag = F.when(label == 1.0, F.lit("1")).otherwise(F.lit("0"))
    return F.concat(F.lit('"'), quoted, F.lit('",'), flag)


def write_lines(df: DataFrame, path: str, line_col: str = "line") -> str:
    """Write one text line per row, no header, as the newest version of the
    output ``path``, and return the folder of part files.

    :func:`read_lines` reads that version alone, so earlier output, also that
    of another process, is replaced as soon as this one is complete.
    """
    folder = next_version(df.sparkSession, path)
    df.select(F.col(line_col).alias("value")).write.text(folder)
    return folder


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read prepared CSV files as raw lines (the text source has the fixed
    schema ``value string``). ``path`` is an output of :func:`write_lines`, or
    names files from elsewhere. Columns: file_name, line."""
    return spark.read.text(newest_version(spark, path) or path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line")
    )
