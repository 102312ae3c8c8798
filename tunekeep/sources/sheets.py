"""Review sheets as tables.

A sheet arrives as ``(sheet, row_pos, cells)`` rows: row 0 is the header, data
rows are ragged (trailing blanks missing, inner blanks ``''``).  Columns are
resolved by header name at run time by joining each row with its sheet's
header row - one row per sheet, so that side is broadcast - and reading the
cell at the name's position.  Rows wider than the header are unreadable and
set aside.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_header(sheet_rows: DataFrame, sheet: str | None = None) -> DataFrame:
    """Data rows of one sheet (or all sheets) with their header and widths."""
    rows = sheet_rows if sheet is None else sheet_rows.filter(F.col("sheet") == sheet)
    headers = (rows.filter(F.col("row_pos") == 0)
               .select("sheet", F.col("cells").alias("header")))
    data = rows.filter(F.col("row_pos") > 0)
    # One header row per sheet: a bounded side, broadcast to every task.
    return (data.join(F.broadcast(headers), "sheet", "left")
            .withColumn("n_cells", F.size("cells"))
            .withColumn("n_header", F.coalesce(F.size("header"), F.lit(0))))


def cell(name: str) -> F.Column:
    """The cell under header ``name``; NULL past the row's end or without that header."""
    return F.get(F.col("cells"), F.array_position(F.col("header"), F.lit(name)) - 1)


def sheet_table(sheet_rows: DataFrame, sheet: str, columns: Sequence[str]) -> DataFrame:
    """Readable data rows of a sheet as ``row_pos`` plus one string column per name."""
    rows = with_header(sheet_rows, sheet).filter(F.col("n_cells") <= F.col("n_header"))
    return rows.select("row_pos", *[cell(c).alias(c) for c in columns])


def rejected_rows(sheet_rows: DataFrame) -> DataFrame:
    """Rows of any sheet with more cells than its header, cells included."""
    rows = with_header(sheet_rows)
    return (rows.filter(F.col("n_cells") > F.col("n_header"))
            .select("sheet", "row_pos", F.col("n_cells").cast("int").alias("n_cells"),
                    F.col("n_header").cast("int").alias("n_header"), "cells"))
