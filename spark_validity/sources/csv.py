"""CSV history files: every cell is text, the first line is the header.

The dialect is the common one: comma separator, double quotes around cells
holding a comma, quote or line break, inner quotes doubled.  An empty cell is
null, and a quoted empty cell is empty text.  Nothing is trimmed, retyped or case-folded, so key ``01`` stays distinct
from ``1``.  A UTF-8 byte-order mark before the header is dropped.  A malformed
line fails the read instead of ending it early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: What the reader returns for a quoted empty cell; only the reader and csv_scan see it.
EMPTY_CELL = "\ue000empty cell\ue000"

READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "escape": '"',
    "quote": '"',
    "mode": "FAILFAST",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": EMPTY_CELL,
}

WRITE_OPTIONS = {
    "header": "true",
    # a file whose cells may hold line breaks is read by one task, so none may grow with the history
    "maxRecordsPerFile": "500000",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_scan(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Reads a CSV history (a file or a folder of part files) with all cells as text.

    With ``line_breaks`` cells may hold quoted line breaks; each file is then one
    read task.  Without, a large file is split and read by many tasks.
    """
    cells = spark.read.options(**READ_OPTIONS, multiLine=line_breaks).csv(path)
    return cells.select(*[F.when(cells[c] != EMPTY_CELL, cells[c]).when(cells[c].isNotNull(), "").alias(name) for name, c in zip(cells.columns, map(_quoted, cells.columns), strict=True)])


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def csv_sink(h: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Writes a history as CSV with a header, in the DataFrame's column order.

    Spark writes a folder of part files through its output committer: the
    folder is complete only when the job commits, and a rerun with
    ``overwrite`` replaces it whole.  No byte-order mark is written.  A file holds
    half a million rows at most, so that many tasks can read the history again.
    """
    h.write.mode(mode).options(**WRITE_OPTIONS).csv(path)
