"""Data quality checks on the raw lines and the landed workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import utc_date
from starforge.functions.names import canonical_name
from starforge.operators.components import connected_components
from starforge.operators.dedupe import latest_copies
from starforge.operators.sets import union_all
from starforge.sources.tables import materialize


def quarantine_rules() -> list:
    """(code, failing condition) of each load check, in reporting order."""
    return [
        ("order_id_null", F.col("order_id").isNull()),
        ("product_id_null", F.col("product_id").isNull()),
        ("customer_id_null", F.col("customer_id").isNull()),
        ("order_date_null", F.col("order_date").isNull()),
        ("quantity_invalid", F.col("quantity").isNull() | (F.col("quantity") < 1)),
        ("discount_invalid", F.col("discount").isNull() | (F.col("discount") < 0) | (F.col("discount") > 1)),
    ]


def order_header_conflicts(lines: DataFrame) -> DataFrame:
    """Orders whose lines disagree on a header field that must be single-valued.

    Distinct values are counted as set sizes per order; an order holds few lines, so the sets
    stay small.
    """
    c = latest_copies(lines).where(F.col("order_id").isNotNull())

    def n(col):
        return F.size(F.collect_set(col)).cast("bigint")

    per = c.groupBy("order_id").agg(
        n(utc_date("order_date")).alias("order_dates"), n(utc_date("ship_date")).alias("ship_dates"),
        n("ship_mode").alias("ship_modes"), n("customer_id").alias("customer_ids"),
        n("returned").alias("returned_values"), F.count(F.lit(1)).alias("lines"),
    )
    counts = ["order_dates", "ship_dates", "ship_modes", "customer_ids", "returned_values"]
    return per.where(F.greatest(*[F.col(x) for x in counts]) > 1)


def repeated_order_products(lines: DataFrame) -> DataFrame:
    """(order, product) pairs carried by more than one workbook row."""
    c = latest_copies(lines).where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    per = c.groupBy("order_id", "product_id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("load_id").alias("loads"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
    )
    return per.where(F.col("rows") >= 2)


def customer_name_variants(lines: DataFrame) -> DataFrame:
    """Customers with several spellings of their name, and how many remain after canonicalizing.

    Only distinct (customer, name) pairs reach the Python canonicalizer.
    """
    names = lines.where(F.col("customer_id").isNotNull() & F.col("customer_name").isNotNull()).select(
        "customer_id", "customer_name"
    ).distinct()
    canon = names.select("customer_name").distinct().withColumn("canonical", canonical_name("customer_name"))
    j = names.join(canon, "customer_name")
    per = j.groupBy("customer_id").agg(
        F.countDistinct("customer_name").alias("spellings"), F.countDistinct("canonical").alias("canonical_names")
    )
    return per.where(F.col("spellings") > 1)


def customer_identity_clusters(lines: DataFrame) -> DataFrame:
    """Customer ids linked through equal canonical names with equal postal codes, transitively.

    cluster_id is the smallest id of the connected group; ids without links are their own group.
    """
    rows = lines.where(F.col("customer_id").isNotNull()).select("customer_id", "customer_name", "postal_code").distinct()
    canon = rows.where(F.col("customer_name").isNotNull()).select("customer_name").distinct().withColumn(
        "canonical", canonical_name("customer_name")
    )
    j = rows.join(canon, "customer_name", "left")
    group = F.when(
        F.col("canonical").isNotNull() & F.col("postal_code").isNotNull(),
        F.concat_ws("\u0000", F.col("canonical"), F.col("postal_code")),
    )
    members = j.select(F.col("customer_id").alias("node"), group.alias("group"))
    labels = connected_components(members, "node", "group")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("customer_id"), F.col("label").alias("cluster_id"), "cluster_size"
    )


def quarantine_reasons() -> F.Column:
    """The failed checks of a raw line, in rule order (empty when the line is loadable)."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in quarantine_rules()]))


def split_quarantine(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with reasons) over the latest copy of each workbook row."""
    c = materialize(latest_copies(lines, ties=lines.columns).withColumn("reasons", quarantine_reasons()))  # both sides see the same copies
    clean = c.where(F.size("reasons") == 0).drop("reasons")
    bad = c.where(F.size("reasons") > 0).select("file_id", "row_id", "load_id", "reasons")
    return clean, bad


def reconcile_file_counts(files: DataFrame, lines: DataFrame, cells: DataFrame) -> DataFrame:
    """Every workbook seen anywhere: landed, pending or missing, rows found vs declared."""
    landed = lines.groupBy("file_id").agg(
        F.countDistinct("row_id").alias("_landed_rows"), F.countDistinct("load_id").alias("loads")
    )
    pending = (
        cells.where((F.col("sheet_index") == 1) & (F.col("row_num") >= 2))
        .select("file_id", "row_num").distinct().groupBy("file_id").agg(F.count(F.lit(1)).alias("_cell_rows"))
    )
    has_cells = cells.select("file_id").distinct().withColumn("_has_cells", F.lit(True))
    reg = files.select("file_id", "declared_rows", F.lit(True).alias("registered"))
    ids = (
        union_all(files.select("file_id"), lines.select("file_id"), cells.select("file_id"))
        .where(F.col("file_id").isNotNull()).distinct()
    )
    j = ids.join(reg, "file_id", "left").join(landed, "file_id", "left").join(pending, "file_id", "left").join(
        has_cells, "file_id", "left"
    )
    state = F.when(F.col("_landed_rows").isNotNull(), "landed").when(F.col("_has_cells").isNotNull(), "pending").otherwise("missing")
    found = (
        F.when(state == "landed", F.col("_landed_rows"))
        .when(state == "pending", F.coalesce(F.col("_cell_rows"), F.lit(0)))
        .otherwise(F.lit(0))
    ).cast("bigint")
    return j.select(
        "file_id", state.alias("state"), F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
        found.alias("found_rows"), F.col("declared_rows").cast("bigint"),
        F.when(F.col("declared_rows").isNotNull(), found == F.col("declared_rows")).alias("matches"),
        F.coalesce(F.col("loads"), F.lit(0)).cast("bigint").alias("loads"),
    )
