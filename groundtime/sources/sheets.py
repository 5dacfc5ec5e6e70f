"""Decoded workbook grids: header detection and named data rows.

A grid row is (source_file, sheet, sheet_idx, row_idx, cells array<string>).
Headers are found per sheet with one partial aggregation; data rows then look
their columns up by name, so reordered or extra columns need no special case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groundtime.functions.text import is_blank, strip_ws
from groundtime.sources.listing import feed_of

SHEET_KEY = ["source_file", "sheet_idx"]
MIN_HEADER_CELLS = 5

# The KLM pilot-report sheet splits its header over two rows; these names
# fill the blank cells A, D, E and F of the upper row (0-based positions).
KLM_PILOT_SHEET_IDX = 5
KLM_PILOT_HEADER_ROW = 6
KLM_PILOT_HEADER_FIX = {0: "report date", 3: "aircraft registration", 4: "aircraft type", 5: "tech log entry"}


# Partition column of a grid that is laid out by file.
FILE_PART = "file_part"


def _file_part(parts: int) -> Column:
    return F.pmod(F.xxhash64("source_file"), F.lit(parts)).cast("int")


def lay_out_by_file(cells: DataFrame, path: str, parts: int = 256) -> DataFrame:
    """Write a grid in `parts` folders, each with all rows of its files, in order, and read it back.

    `cells_of` then reads the folders of the files asked for and nothing else.
    """
    order = [FILE_PART, "source_file", "sheet_idx", "row_idx"]
    placed = cells.withColumn(FILE_PART, _file_part(parts)).repartitionByRange(*order).sortWithinPartitions(*order)
    placed.withColumn("parts", F.lit(parts)).write.mode("errorifexists").partitionBy("parts", FILE_PART).parquet(path)
    schema = T.StructType([*cells.schema.fields, T.StructField("parts", T.IntegerType()), T.StructField(FILE_PART, T.IntegerType())])
    return cells.sparkSession.read.schema(schema).parquet(path)


def cells_of(cells: DataFrame, files: DataFrame) -> DataFrame:
    """The part of a grid that may hold rows of some files (source_file); all of it if not laid out by file."""
    if FILE_PART not in cells.columns:
        return cells
    laid_out = cells.select("parts").limit(1).collect()
    wanted = files.select(_file_part(laid_out[0].parts)).distinct().collect() if laid_out else []
    return cells.where(F.col(FILE_PART).isin([row[0] for row in wanted])).drop("parts", FILE_PART)


def filled_cells(cells: Column) -> Column:
    """Number of non-blank cells in a row."""
    return F.size(F.filter(cells, lambda x: ~is_blank(x)))


def header_name(cell: Column) -> Column:
    """Column name of a header cell: trimmed, lower-cased, null when blank."""
    t = F.lower(strip_ws(cell))
    return F.when(t != "", t)


def sheet_headers(grid: DataFrame) -> DataFrame:
    """One row per sheet: (source_file, sheet_idx, sheet, header_row_idx, names).

    The header is the lowest row with at least five non-blank cells; sheets
    without one keep a null header_row_idx, so the same single aggregation
    also lists every sheet. min_by is combined map-side, so only one small
    row per sheet and task is shuffled.
    """
    qualifies = filled_cells(F.col("cells")) >= MIN_HEADER_CELLS
    return (
        grid.groupBy(*SHEET_KEY)
        .agg(
            F.first("sheet").alias("sheet"),
            F.min_by(F.when(qualifies, F.struct("row_idx", "cells")), F.when(qualifies, F.col("row_idx"))).alias("h"),
        )
        .select(
            *SHEET_KEY,
            "sheet",
            F.col("h.row_idx").alias("header_row_idx"),
            F.transform("h.cells", header_name).alias("names"),
        )
    )


def data_rows(grid: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Rows below each sheet's header that have at least one non-blank cell.

    Adds header_row_idx and names. Sheets without a header give no rows.
    """
    headers = sheet_headers(grid) if headers is None else headers
    found = headers.where(F.col("header_row_idx").isNotNull()).drop("sheet")
    rows = grid.where(filled_cells(F.col("cells")) > 0)
    return rows.join(found, SHEET_KEY, "inner").where(F.col("row_idx") > F.col("header_row_idx"))


def cell(name: str | Column) -> Column:
    """Value of the named column in a data row; null when absent or past the end."""
    pos = F.array_position(F.col("names"), F.lit(name))
    return F.get(F.col("cells"), (pos - 1).cast("int"))


def promote_header(grid: DataFrame) -> DataFrame:
    """Long form of every sheet: one row per data row and named column.

    A name occurring twice keeps its first position; blank header cells name
    no column; value is null past the end of the row.
    """
    rows = data_rows(grid)
    named = rows.select(
        "source_file",
        "sheet_idx",
        "sheet",
        "row_idx",
        "header_row_idx",
        "cells",
        "names",
        F.posexplode("names").alias("pos", "column_name"),
    )
    first = F.array_position(F.col("names"), F.col("column_name")) == F.col("pos") + 1
    return named.where(F.col("column_name").isNotNull() & first).select(
        "source_file",
        "sheet_idx",
        "sheet",
        "row_idx",
        "header_row_idx",
        "column_name",
        F.get(F.col("cells"), F.col("pos")).alias("value"),
    )


def repair_klm_pilot_header(grid: DataFrame) -> DataFrame:
    """Fill the blank upper-header cells of the KLM pilot-report sheet.

    Applies to row 6 of sheet 5 in files routed to KLM; the row is extended
    with nulls when shorter. Every other row passes through unchanged.
    """
    target = (
        (feed_of(F.col("source_file")) == "klm")
        & (F.col("sheet_idx") == KLM_PILOT_SHEET_IDX)
        & (F.col("row_idx") == KLM_PILOT_HEADER_ROW)
    )
    width = F.greatest(F.size("cells"), F.lit(max(KLM_PILOT_HEADER_FIX) + 1))

    def fix(i: Column) -> Column:
        expr = None
        for pos, name in KLM_PILOT_HEADER_FIX.items():
            expr = F.when(i == pos, F.lit(name)) if expr is None else expr.when(i == pos, F.lit(name))
        return expr.otherwise(F.get(F.col("cells"), i))

    repaired = F.transform(F.sequence(F.lit(0), width - 1), fix)
    return grid.withColumn("cells", F.when(target, repaired).otherwise(F.col("cells")))


def klm_pilot_sheets(grid: DataFrame) -> DataFrame:
    """The repaired pilot-report sheets of KLM files."""
    return repair_klm_pilot_header(
        grid.where((F.col("sheet_idx") == KLM_PILOT_SHEET_IDX) & (feed_of(F.col("source_file")) == "klm"))
    )


def override_header(grid: DataFrame) -> DataFrame:
    """promote_header applied to the repaired KLM pilot-report sheets."""
    return promote_header(klm_pilot_sheets(grid))
