"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import tempfile

import pytest

from starforge import jobs
from starforge.operators.dedupe import latest_copies
from tests.compare import TABLES

NAMES = [
    "units_by_region_category_year", "return_rate_by_ship_mode_year", "ship_delay_by_mode",
    "top_products_by_category_year", "sales_person_year_ranking", "customer_lifetime_summary",
    "repeat_purchase_cohorts", "discount_band_summary", "lines_per_order_histogram", "product_pairs_in_orders",
    "late_arrival_profile", "column_null_profile", "weekend_weekday_units", "rolling_12_month_units",
    "yoy_units_by_region", "rfm_scores", "account_concentration", "monthly_sales_by_category",
    "order_header_conflicts", "repeated_order_products", "reconcile_file_counts", "audit_customer_history",
    "current_customer_versions", "new_customer_ids", "point_in_time_customer_lookup", "repair_validity_overlaps",
    "assign_product_keys", "normalize_headers", "approx_heavy_hitter_products",
    "silver_order_lines", "silver_orders", "silver_products", "silver_customers", "dim_customer_rebuild",
    "customers_as_of_date", "segment_migration_matrix", "customer_moves_by_region", "dim_product",
    "fact_sales", "fact_sales_for_run_date", "unmatched_fact_lines", "fact_units_reconciliation",
    "workbook_rows", "extend_dim_date", "quarantine_invalid_lines", "detect_customer_changes",
    "product_attribute_changes", "dedupe_landed_lines", "star_units_by_region_category_year",
]


@pytest.fixture(scope="module")
def odd_unique(spark, data_dir) -> str:
    """The odd tables with each workbook row once.

    Copies of a workbook row that share its greatest load but differ may be resolved either
    way; both engines get the same resolved input so their results can be compared exactly.
    """
    folder = tempfile.mkdtemp(prefix="starforge-odd-")
    src = f"{data_dir}/odd"
    for t in TABLES:
        df = spark.read.parquet(f"{src}/{t}.parquet")
        if t == "landed_lines":
            df = latest_copies(df)
        df.coalesce(1).write.parquet(f"{folder}/{t}.parquet")
    return folder


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dedupe_keeps_one_of_the_newest_copies(spark, data_dir, scale):
    """Copies of one load may differ; any of them may stay, so this query can't be compared row by row."""
    lines = spark.read.parquet(f"{data_dir}/{scale}/landed_lines.parquet")
    found = jobs.dedupe_landed_lines(spark, f"{data_dir}/{scale}")
    newest = {(r["file_id"], r["row_id"]): r["load_id"] for r in lines.groupBy("file_id", "row_id").agg({"load_id": "max"}).toDF("file_id", "row_id", "load_id").collect()}
    rows = found.collect()
    assert len(rows) == len(newest) and all(newest[r["file_id"], r["row_id"]] == r["load_id"] for r in rows)
    assert set(map(tuple, rows)) <= set(map(tuple, lines.select(found.columns).collect()))
