"""Export files: reading raw lines and writing semicolon files.

Written files hold the raw lines unchanged, one per line, with the export
header as the first line of every file.  The CSV writer is used with a
single column named after the header, quoting off and white space kept, so
lines containing ';' or '"' are written exactly as read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from sensorlake.schema import HEADER
from sensorlake.session import shared_dir


def write_semicolon_files(
    lines: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
) -> None:
    """Write the ``line`` column as header-first text files under ``path``.

    ``lines`` should already be partitioned and sorted so that each task
    holds a contiguous run of lines; each task writes one file per output
    folder it touches, in its row order.
    """
    cols = [F.col("line").alias(HEADER)] + [F.col(c) for c in (partition_by or [])]
    writer = (
        lines.select(*cols)
        .write.mode(mode)
        .option("header", True)
        .option("sep", "\u0001")
        .option("quote", "")
        .option("escape", "")
        .option("quoteAll", False)
        .option("escapeQuotes", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def text_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Lines of the text files under ``path`` with the file and the block of
    it that they come from.  Only a line feed, or a carriage return before
    one, ends a line."""
    raw = reader.option("lineSep", "\n").option("recursiveFileLookup", True).text(path)
    line = F.regexp_replace("value", r"\r\z", "")
    return raw.select(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"), line.alias("line"))


def number_lines(lines: DataFrame) -> DataFrame:
    """Lines from ``text_lines`` with their number in their file and, as
    ``line_id``, their position in all files, which are ordered by name.

    Large files are read in blocks by several tasks.  The lines are kept in
    the checkpoint folder first, so that their blocks do not change between
    counting and numbering; then one row per block says how many lines lie
    before it.
    """
    shared_dir(lines.sparkSession)
    placed = lines.select("file_name", "block", "line", F.monotonically_increasing_id().alias("at")).checkpoint()
    counted = placed.groupBy("file_name", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))

    def before(window: WindowSpec) -> Column:
        return F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    blocks = counted.select(
        "file_name",
        "block",
        "first",
        before(Window.orderBy("file_name", "block")).alias("before"),
        before(Window.partitionBy("file_name").orderBy("block")).alias("before_in_file"),
    )
    nth = F.col("at") - F.col("first") + 1
    return placed.join(blocks, ["file_name", "block"]).select(
        (F.col("before") + nth).alias("line_id"), "file_name", (F.col("before_in_file") + nth).alias("line_no"), "line"
    )


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """The export lines of a folder of semicolon-separated text files."""
    return number_lines(text_lines(spark.read, path))
