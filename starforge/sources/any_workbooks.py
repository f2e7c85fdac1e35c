"""Land workbooks of any shape into one raw table that has a column for every header seen so far.

The table keeps each value's text exactly as stored. ``any_workbook_columns`` notes, per workbook and column,
whether all cells there are numbers, so a column reads as numbers only while no workbook says otherwise. Rows
that landed before a column first appeared are NULL there; their files stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.names import normalize_header
from starforge.operators.sets import union_all
from starforge.sources.tables import TableSpec, Warehouse, materialize, quoted
from starforge.sources.workbooks import HeaderCollisionError, finite_number, first_sheet

# A hyphen never occurs in a normalized header, so these two can't clash with a sheet's columns.
FILE, ROW = "workbook-id", "row-number"
COLUMNS = TableSpec(
    "any_workbook_columns", "bronze", "file_id bigint, column_name string, numeric boolean", ("file_id", "column_name"),
    "Columns of each landed workbook, and whether all their cells are numbers.",
)


def _define(wh: Warehouse) -> list[str]:
    """Make both tables known with the columns landed so far, and return these."""
    wh.define(COLUMNS)
    names = sorted(r[0] for r in wh.read(COLUMNS.name).select("column_name").distinct().collect())  # one per header
    ddl = ", ".join([f"`{FILE}` bigint, `{ROW}` int", *(f"{quoted(n)} string" for n in names)])
    wh.define(TableSpec("any_workbook_rows", "bronze", ddl, (FILE, ROW), "First sheets of workbooks of any shape, as text."))
    return names


def _named_cells(cells: DataFrame) -> DataFrame:
    """Cells of first sheets with their column's normalized header; without header text that is unnamed:_0 and so on."""
    first = first_sheet(cells)
    heads = first.where("row_num = 1 AND value <> ''").select("file_id", "col_num", normalize_header("value").alias("column_name"))
    unnamed = F.concat(F.lit("unnamed:_"), F.col("col_num") - 1)
    return first.where("row_num > 1 OR value <> ''").join(heads, ["file_id", "col_num"], "left").withColumn("column_name", F.coalesce("column_name", unnamed))


def land_any_workbooks(wh: Warehouse, cells: DataFrame) -> None:
    """Append the first sheet of every workbook that has not landed yet; a stopped run is finished by the next.

    Raises HeaderCollisionError, before anything is written, if two columns of a workbook have one name.
    """
    _define(wh)
    known = wh.read(COLUMNS.name).select("file_id").distinct()
    landed = wh.read("any_workbook_rows").select(F.col(quoted(FILE)).alias("file_id")).distinct()
    named = materialize(_named_cells(cells.join(known.join(landed, "file_id"), "file_id", "left_anti")))
    clash = named.groupBy("file_id", "column_name").agg(F.count_distinct("col_num").alias("n")).where("n > 1").first()
    if clash:
        raise HeaderCollisionError(f"workbook {clash['file_id']}: {clash['n']} columns are named {clash['column_name']!r}")
    numeric = F.bool_and((F.col("row_num") == 1) | ((F.col("cell_type") == "n") & finite_number(F.col("value")).isNotNull()))
    wh.append(COLUMNS.name, named.join(known, "file_id", "left_anti").groupBy("file_id", "column_name").agg(numeric.alias("numeric")))

    names = _define(wh)
    rows = named.where("row_num > 1").join(landed, "file_id", "left_anti").groupBy(F.col("file_id").alias(FILE), F.col("row_num").alias(ROW))
    wh.append("any_workbook_rows", rows.pivot("column_name", names).agg(F.first("value")))


def read_any_workbooks(wh: Warehouse) -> DataFrame:
    """All landed rows: one column per header, a double where all its cells are numbers, else text."""
    names = _define(wh)
    text = {r[0] for r in wh.read(COLUMNS.name).where("NOT numeric").select("column_name").distinct().collect()}
    return wh.read("any_workbook_rows").select(
        quoted(FILE), quoted(ROW), *[F.col(quoted(n)) if n in text else finite_number(F.col(quoted(n))).alias(n) for n in names]
    )


def any_workbook_cells(wh: Warehouse) -> DataFrame:
    """The landed rows as one row per cell, with its number or its text."""
    rows, parts = read_any_workbooks(wh), []
    for kind, mine, other in (("double", "number_value", "text_value"), ("string", "text_value", "number_value")):
        names = [F.col(quoted(f.name)) for f in rows.schema.fields if f.name not in (FILE, ROW) and f.dataType.simpleString() == kind]
        if names:
            cells = rows.unpivot([quoted(FILE), quoted(ROW)], names, "column_name", mine).where(F.col(mine).isNotNull())
            parts.append(cells.withColumn(other, F.lit(None).cast("string" if kind == "double" else "double")))
    if not parts:
        return wh.spark.createDataFrame([], "file_id bigint, row_num int, column_name string, number_value double, text_value string")
    return union_all(*parts).select(F.col(quoted(FILE)).alias("file_id"), F.col(quoted(ROW)).alias("row_num"), "column_name", "number_value", "text_value")
