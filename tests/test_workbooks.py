"""Workbooks with misfit values, of any shape and of many rows. All cells are made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import tracemalloc
import zipfile

import pytest
from pyspark.sql import functions as F

from starforge import jobs
from starforge.sources import any_workbooks, xlsx
from starforge.sources.tables import Warehouse

SCHEMA = "file_id bigint, sheet_name string, sheet_index int, row_num int, col_num int, cell_ref string, cell_type string, value string"


def cells(spark, *books):
    """Cells from (file_id, headers, rows); a value that is a tuple gives its cell type too."""
    out = []
    for file_id, headers, rows in books:
        for r, row in enumerate([headers, *rows], 1):
            for c, v in enumerate(row, 1):
                if v is not None:
                    kind, text = v if isinstance(v, tuple) else ("s", v)
                    out.append((file_id, "Data", 1, r, c, f"X{r}", kind, text))
        out.append((file_id, "Notes", 2, 1, 1, "A1", "s", "not data"))
    return spark.createDataFrame(out, SCHEMA)


def test_misfits_land_as_null_and_are_reported(spark, warehouse_base):
    quantities = {"12 pcs": None, "2.5": None, " 2.0 ": 2, "1E3": 1000, "9223372036854775807": 2**63 - 1, "9223372036854775808": None, "1E-20": None, " ": None, "-3": -3, "NaN": None, "1d": None}
    sales = {"1.5": 1.5, "1E-3": 0.001, "Infinity": None, "1E400": None, ".5": 0.5, "0x10": None, "": None}
    days = {"25569": dt.datetime(1970, 1, 1), "unknown": None, "-1": None, "2958466": None, "2958465": dt.datetime(9999, 12, 31), "25569.5": dt.datetime(1970, 1, 1, 12)}
    book = [(q, None, None) for q in quantities] + [(None, s, None) for s in sales] + [(None, None, d) for d in days]
    wh = Warehouse(spark, warehouse_base)
    source = cells(spark, (1, ["Quantity", "Sales", "Order Date"], book))
    for _ in range(2):  # the second run finds everything landed
        jobs.land_pending(wh, source, dt.datetime(2027, 1, 9, tzinfo=dt.timezone.utc))
    landed = {r["row_id"]: r for r in wh.read("raw_lines").withColumn("day", F.date_format("order_date", "yyyy-MM-dd HH")).collect()}
    wanted = [*quantities.values(), *sales.values(), *days.values()]
    for i, (texts, want) in enumerate(zip(book, wanted), 2):
        column = ["quantity", "sales", "day"][[t is not None for t in texts].index(True)]
        assert landed[i][column] == (want.strftime("%Y-%m-%d %H") if isinstance(want, dt.datetime) else want), texts
    misfits = [(1, i, c, t) for i, (row, want) in enumerate(zip(book, wanted), 2) for c, t in zip(["quantity", "sales", "order_date"], row) if t and t.strip() and want is None]
    assert sorted(map(tuple, wh.read("rejected_values").collect())) == sorted(misfits)


BOOKS = [
    (1, ["File ID", "Price (USD/Unit)", None, "a.b, `c`"], [[("n", "7"), ("n", "1E2"), ("n", "3"), "x"], [("n", "8"), None, None, " y "]]),
    (2, ["Size", "File ID"], [["XL", ("n", "9.50")], [None, None], [None, ("n", "1")]]),
    (3, ["Price (USD/Unit)", "Empty"], [["ask", None]]),
    (4, ["Only Headers"], []),
]


@pytest.mark.parametrize("order", [[[0, 1, 2, 3]], [[2], [3], [0], [1]]])
def test_workbooks_of_any_shape(spark, warehouse_base, order):
    wh = Warehouse(spark, warehouse_base)
    for part in [*order, [0, 3]]:
        any_workbooks.land_any_workbooks(wh, cells(spark, *[BOOKS[i] for i in part]))
    found = sorted(map(tuple, any_workbooks.any_workbook_cells(wh).collect()))
    assert found == sorted([
        (1, 2, "file_id", 7.0, None), (1, 3, "file_id", 8.0, None), (2, 2, "file_id", 9.5, None), (2, 4, "file_id", 1.0, None),
        (1, 2, "price_usd_unit", None, "1E2"), (3, 2, "price_usd_unit", None, "ask"), (1, 2, "unnamed:_2", 3.0, None),
        (1, 2, "a.b,_`c`", None, "x"), (1, 3, "a.b,_`c`", None, " y "), (2, 2, "size", None, "XL"),
    ])
    assert {"only_headers", "empty"} <= set(any_workbooks.read_any_workbooks(wh).columns)


def test_long_sheet_decodes_in_fixed_memory():
    def book(rows: int) -> bytes:
        out, main = io.BytesIO(), xlsx.MAIN[1:-1]
        with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
            z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{xlsx.REL[1:-1]}"><sheets><sheet name="S" r:id="r1"/></sheets></workbook>')
            z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{xlsx.PKG[1:-1]}"><Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>')
            z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>' + "".join(f"<row><c><v>{i}</v></c><c><v>1</v></c></row>" for i in range(rows)) + "</sheetData></worksheet>")
        return out.getvalue()

    peaks = []
    for rows in (5_000, 50_000):
        content = book(rows)
        tracemalloc.start()
        last = None
        for n, last in enumerate(xlsx.decode_workbook("b", content), 1):
            pass
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert n == 2 * rows and last == ("b", "S", 1, rows, 2, f"B{rows}", "n", "1")
    assert peaks[1] < 2 * peaks[0]


def test_clustered_fact_keeps_rows_and_prunes_files(spark, data_dir, warehouse_base):
    wh = Warehouse(spark, warehouse_base)
    files = jobs.cluster_fact_sales(spark, f"{data_dir}/sf0.01", warehouse=wh).collect()
    fact = wh.read("fact_sales_clustered")
    total = sum(f["rows"] for f in files)
    assert total == fact.count() and 32 <= len(files) <= 128 and max(f["rows"] for f in files) <= 3 * total / len(files)
    for column in ("date_key", "order_id"):
        values = [r[0] for r in fact.select(column).distinct().collect()]
        hit = sum(f[f"first_{column}"] <= v <= f[f"last_{column}"] for v in values for f in files)
        assert hit / len(values) <= len(files) / 4
    before = fact.toPandas()
    jobs.cluster_fact_sales(spark, f"{data_dir}/sf0.01", 10, wh)
    again = wh.read("fact_sales_clustered").toPandas()
    key = ["order_id", "product_id"]
    assert before.sort_values(key, ignore_index=True).equals(again.sort_values(key, ignore_index=True))


def test_tables_by_name(spark, data_dir, warehouse_base):
    wh = Warehouse(spark, warehouse_base)
    rows = {r["table_name"]: r for r in jobs.warehouse_tables_by_name(spark, f"{data_dir}/sf0.001", wh).collect()}
    assert len(rows) == 8 and all(r["rows_before"] > 0 for r in rows.values())
    for name, r in rows.items():
        stored = wh.read(jobs.NAMED_TABLES[name])
        assert r["rows_after"] == (stored.where("is_current") if name == "gold.dim_customer" else stored).count()
    assert spark.table("gold.fact_sales").count() == wh.read("fact_sales_by_month").count() > 0
