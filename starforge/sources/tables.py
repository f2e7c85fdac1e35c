"""Typed table specs and a path-based warehouse of Parquet tables with atomic commits.

Parquet has no MERGE, so every upsert in this library computes the next table state as a
DataFrame and a separate write step stores it. Files are written to a folder of their own first and
become part of the table by one small commit record, which lists the folders that make up the
table's state. The record appears by a single rename, and every read follows the newest one. A run
stopped at any point so leaves the old state or the new one: appends, replacements and rewrites of
single partitions alike. One writer per table at a time is assumed.

Folders that no state needs any more are removed only if the same ``Warehouse`` instance wrote them
and they are two states old, so readers may finish. What earlier runs left is up to the storage's
lifecycle rules.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
    "decimal(5,2)": T.DecimalType(5, 2),
}


_FIELD = re.compile(r"\s*(?:`((?:[^`]|``)+)`|(\w+))\s+(\w+(?:\([\d,]+\))?)\s*(?:,|$)")


def schema_of(ddl: str) -> T.StructType:
    """StructType from 'name type, `other name` type, ...' using the simple types above."""
    return T.StructType([T.StructField((q or name).replace("``", "`"), _TYPES[typ.lower()], True) for q, name, typ in _FIELD.findall(ddl)])


def quoted(name: str) -> str:
    """A column name as SQL and ``F.col`` take it, whatever characters it has."""
    return f"`{name.replace('`', '``')}`"


RAW_LINES_DDL = (
    "load_id bigint, file_id bigint, loaded_at timestamp, row_id bigint, order_id string, "
    "order_date timestamp, ship_date timestamp, ship_mode string, customer_id string, "
    "customer_name string, segment string, country string, city string, state string, "
    "postal_code string, region string, retail_sales_people string, product_id string, "
    "category string, sub_category string, product_name string, sales double, quantity bigint, "
    "discount double, profit double, returned string"
)
CUSTOMER_DIM_DDL = (
    "customer_key bigint, customer_id string, customer_name string, segment string, "
    "country string, city string, state string, postal_code string, region string, "
    "order_date date, valid_from date, valid_to date, is_current boolean"
)
PRODUCT_DIM_DDL = (
    "product_key bigint, product_id string, product_name string, category string, "
    "sub_category string, updated_at timestamp"
)
FACT_DDL = (
    "order_id string, product_id string, customer_key bigint, product_key bigint, "
    "date_key int, quantity int, discount decimal(5,2)"
)


@dataclass(frozen=True)
class TableSpec:
    """Name, layer, typed schema, business key, comment and properties of a warehouse table."""

    name: str
    layer: str
    ddl: str
    keys: tuple[str, ...] = ()
    comment: str = ""
    partition_by: tuple[str, ...] = ()
    properties: dict = field(default_factory=dict)
    bucket_by: tuple[str, ...] = ()  # upserts rewrite only the hash buckets of the keys they touch
    buckets: int = 1  # to begin with; they double as they outgrow BUCKET_BYTES
    state: str = ""  # columns that only the library's own updates read
    known_as: str = ""  # name in the catalog, if another one

    @property
    def schema(self) -> T.StructType:
        return schema_of(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def stored_schema(self) -> T.StructType:
        return schema_of(f"{self.ddl}, {self.state}") if self.state else self.schema

    @property
    def folders_by(self) -> tuple[str, ...]:
        return (BUCKET,) if self.bucket_by else self.partition_by


BUCKET = "key_bucket"  # its values are like 3of16
BUCKET_BYTES = 256 * 1024 * 1024
_SEEN = "load_id bigint, file_id bigint, row_id bigint"  # the raw row that an entity row was taken from
_FILE_PROPS = {"starforge.target_file_bytes": str(128 * 1024 * 1024)}

SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in [
        TableSpec("raw_lines", "bronze", RAW_LINES_DDL, ("file_id", "row_id"),
                  "Raw order lines, append-only; one row per workbook row per load.", (), _FILE_PROPS, known_as="sales"),
        TableSpec("products", "silver",
                  "product_id string, product_name string, category string, sub_category string, "
                  "updated_at timestamp", ("product_id",),
                  "Products entity: one row per product id, latest attributes.", (), _FILE_PROPS, ("product_id",), state=_SEEN),
        TableSpec("orders", "silver",
                  "order_id string, order_date date, ship_date date, ship_mode string, "
                  "returned string, customer_id string, sales_person_name string", ("order_id",),
                  "Order headers: one row per order id.", (), _FILE_PROPS, ("order_id",), state=_SEEN),
        TableSpec("order_lines", "silver",
                  "order_id string, product_id string, quantity int, discount decimal(5,2)",
                  ("order_id", "product_id"),
                  "Order lines at (order, product) grain from the newest load carrying the pair.",
                  (), _FILE_PROPS, ("order_id",), state="load_id bigint"),
        TableSpec("customers", "silver",
                  "customer_id string, customer_name string, segment string, country string, "
                  "city string, state string, postal_code string, region string, order_date date",
                  ("customer_id",),
                  "Customers entity: attributes as of each customer's latest order date.", (),
                  _FILE_PROPS, ("customer_id",), state=_SEEN),
        TableSpec("customer_days", "silver",
                  "customer_id string, day date, customer_name string, segment string, country string, "
                  "region string, state string, city string, postal_code string", ("customer_id", "day"),
                  "Each customer's attributes on every day with an order: what the versions are made of.", (),
                  _FILE_PROPS, ("customer_id",), state=_SEEN),
        TableSpec("dim_customer", "gold", CUSTOMER_DIM_DDL, ("customer_id", "valid_from"),
                  "Customer dimension, type 2: half-open [valid_from, valid_to) versions.", (),
                  _FILE_PROPS, ("customer_id",)),
        TableSpec("dim_product", "gold", PRODUCT_DIM_DDL, ("product_id",),
                  "Product dimension, type 1, with surrogate keys.", (), _FILE_PROPS, ("product_id",)),
        TableSpec("dim_date", "gold",
                  "date date, date_key int, year int, month int, day int, week int, quarter int, "
                  "day_of_week int, is_weekend int", ("date",),
                  "Calendar: one row per day; day_of_week 1 = Sunday; ISO week.", (), _FILE_PROPS),
        TableSpec("fact_sales_by_month", "gold", FACT_DDL + ", order_month date",
                  ("order_id", "product_id"),
                  "Sales fact at (order, product) grain, partitioned by the first day of the order month.", ("order_month",),
                  _FILE_PROPS, known_as="fact_sales"),
        TableSpec("late_customers", "gold",
                  "customer_id string, first_late_day date, open_valid_from date, reported_at timestamp",
                  ("customer_id",),
                  "Customers whose new observations predate their open version.", (), {}),
        TableSpec("rejected_values", "bronze", "file_id bigint, row_id bigint, column_name string, value string",
                  ("file_id", "row_id", "column_name"), "Workbook values that didn't fit their column's type when landed.", (), {}),
        TableSpec("clean_lines", "silver", RAW_LINES_DDL, ("file_id", "row_id"),
                  "Raw lines that pass the load checks.", (), _FILE_PROPS),
        TableSpec("daily_units", "gold", "day date, region string, units bigint, lines bigint",
                  ("day", "region"), "Running units and lines per order day and region.", (), {}),
        TableSpec("applied_loads", "gold", "stream string, load_id bigint, applied_at timestamp",
                  ("stream", "load_id"), "Loads a streaming job has applied, for exactly-once replays.", (), {}),
        TableSpec("late_customer_loads", "gold",
                  "load_id bigint, customer_id string, first_late_day date, open_valid_from date",
                  ("load_id", "customer_id"), "Late customers reported per streamed load.", (), {}),
        TableSpec("quarantine", "silver",
                  "file_id bigint, row_id bigint, load_id bigint, reasons string", ("file_id", "row_id"),
                  "Raw lines that fail a load check, with reasons.", (), {}),
    ]
}


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one of the input tables stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        raise RuntimeError("spark.checkpoint.dir is not set; lineage cannot be cut reliably")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def rename_path(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if not fs.rename(s, d):
        raise RuntimeError(f"could not rename {src} to {dst}")


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library wrote in the same run (callers guarantee that)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of a folder (partition folders of a table)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in a folder."""
    fs, p = _fs(spark, path)
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isFile()] if fs.exists(p) else []


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


class Warehouse:
    """Parquet tables under one root folder: ``<root>/<layer>/<table>``.

    A table's files lie in ``data/part=<id>``, its commit records in ``_commits``. Tables with ``bucket_by``
    keep the rows of each hash bucket in a folder of their own.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._own: dict[str, list[str]] = {}  # by table, parts that this instance wrote
        self._defined: dict[str, TableSpec] = {}

    @classmethod
    def fresh(cls, spark: SparkSession, base: str | None = None) -> "Warehouse":
        """A new, empty warehouse in its own folder under ``base``.

        ``base`` defaults to the setting ``starforge.warehouse.dir``, else a ``starforge``
        folder in the shared checkpoint directory.
        """
        base = base or spark.conf.get("starforge.warehouse.dir", None)
        if not base:
            base = f"{checkpoint_dir(spark).rstrip('/')}/starforge"
        return cls(spark, f"{base.rstrip('/')}/run-{uuid.uuid4().hex[:12]}")

    def define(self, spec: TableSpec) -> None:
        """Make a table of the caller's own known to this warehouse, under its spec's name."""
        if spec.name in SPECS:
            raise ValueError(f"{spec.name} is one of the library's tables")
        self._defined[spec.name] = spec

    def spec(self, name: str) -> TableSpec:
        return self._defined.get(name) or SPECS[name]

    def path(self, name: str) -> str:
        return f"{self.root}/{self.spec(name).layer}/{name}"

    def _commits(self, name: str) -> list[str]:
        return sorted(f for f in list_files(self.spark, f"{self.path(name)}/_commits") if f.isdigit())

    def entries(self, name: str, back: int = 0) -> list[str]:
        """The folders, relative to the table's data, of its newest state or one ``back`` steps ago."""
        commits = self._commits(name)
        if len(commits) <= back:
            return []
        return read_text(self.spark, f"{self.path(name)}/_commits/{commits[-1 - back]}").split()

    def exists(self, name: str) -> bool:
        return bool(self._commits(name))

    def read(self, name: str) -> DataFrame:
        """The newest committed state; a later commit doesn't change what this DataFrame reads."""
        return self._open(name, self.entries(name)).select(*map(quoted, self.spec(name).columns))

    def read_state(self, name: str) -> DataFrame:
        """Like ``read``, with the columns that only updates need."""
        return self._open(name, self.entries(name))

    def _open(self, name: str, entries: list[str]) -> DataFrame:
        """The rows of some of the table's folders, with the columns that only updates read."""
        spec = self.spec(name)
        data = f"{self.path(name)}/data"
        if not entries:
            return self.spark.createDataFrame([], spec.stored_schema)
        parts: dict[str, set[str]] = {}
        for part, _, inner in (e.partition("/") for e in entries):
            parts.setdefault(part, set()).add(inner)
        paths = []
        for part, inner in parts.items():  # a part that is wholly in use is listed as one folder
            whole = inner == {""} or inner == set(list_dirs(self.spark, f"{data}/{part}"))
            paths += [f"{data}/{part}"] if whole else [f"{data}/{part}/{i}" for i in sorted(inner)]
        found = self.spark.read.schema(spec.stored_schema).option("basePath", data).parquet(*paths)
        return found.select(*map(quoted, spec.stored_schema.names))

    def size(self, name: str) -> int:
        """Bytes of the newest state."""
        return sum(path_size(self.spark, f"{self.path(name)}/data/{e}") for e in self.entries(name))

    def _write(self, name: str, df: DataFrame, buckets: int = 0) -> list[str]:
        """Write rows to a new part and return its folders; no reader sees them yet."""
        part = f"part={uuid.uuid4().hex}"
        folder = f"{self.path(name)}/data/{part}"
        partition_by = self.spec(name).folders_by
        df = self.conform(name, df)
        if self.spec(name).bucket_by:
            buckets = buckets or self._buckets(name)
            if buckets == 1:
                df.write.parquet(f"{folder}/{BUCKET}=0of1")
                self._own.setdefault(name, []).append(part)
                return [f"{part}/{BUCKET}=0of1"]
            df = df.withColumn(BUCKET, self._bucket(name, buckets))
        if partition_by:  # few files a partition; adaptive execution splits large ones
            df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(folder)
        else:
            df.write.parquet(folder)
        self._own.setdefault(name, []).append(part)
        return [f"{part}/{d}" for d in list_dirs(self.spark, folder)] if partition_by else [part]

    def _buckets(self, name: str) -> int:
        """The number of buckets of the table's newest state."""
        return next((int(e.rpartition("of")[2]) for e in self.entries(name)), self.spec(name).buckets)

    def _bucket(self, name: str, buckets: int) -> Column:
        spec = self.spec(name)
        number = F.pmod(F.xxhash64(*[F.col(k).cast(spec.schema[k].dataType) for k in spec.bucket_by]), F.lit(buckets))
        return F.concat(number.cast("string"), F.lit(f"of{buckets}"))

    def _commit(self, name: str, entries: list[str]) -> None:
        """Make the folders the table's state, in one step."""
        commits = self._commits(name)
        number = int(commits[-1]) + 1 if commits else 0
        folder = f"{self.path(name)}/_commits"
        draft = f"{folder}/.draft-{uuid.uuid4().hex}"
        write_text(self.spark, draft, "\n".join(entries))
        rename_path(self.spark, draft, f"{folder}/{number:012d}")
        needed = {e.split("/")[0] for e in [*entries, *self.entries(name, back=1)]}
        for part in [p for p in self._own.get(name, []) if p not in needed]:
            delete_path(self.spark, f"{self.path(name)}/data/{part}")
            self._own[name].remove(part)
        if self._catalog_table(name):
            self._publish(name, entries)

    def conform(self, name: str, df: DataFrame) -> DataFrame:
        """Cast and order columns as the spec says; missing columns become NULL."""
        spec = self.spec(name)
        cols = set(df.columns)
        return df.select(*[
            (F.col(quoted(f.name)) if f.name in cols else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in spec.stored_schema.fields
        ])

    def create(self, name: str) -> bool:
        """Create the table empty if it is absent. True if created."""
        if self.exists(name):
            return False
        self._commit(name, [])
        return True

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows; all of them appear at once. Creates the table if it is absent."""
        new = self._write(name, df)
        self._commit(name, [*self.entries(name), *new])

    def replace(self, name: str, df: DataFrame, check: Callable[[DataFrame], None] | None = None) -> None:
        """Store df as the table's new content. ``df`` may read the table itself.

        ``check`` gets the written rows before any reader sees them, and raises to keep the old state.
        """
        new = self._write(name, df)
        if check:
            check(self._open(name, new))
        self._commit(name, new)

    def rewrite(self, name: str, keys: DataFrame, change: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the buckets that hold the given keys by ``change`` of their rows, in one step.

        ``keys`` has the columns that the table is bucketed by, repeats allowed. ``change`` also gets the
        columns that only updates read; it may add and drop rows of these keys. All other buckets keep their
        files. A table without buckets, or without rows, is replaced whole, and so is one with a bucket that has
        become too large: it gets twice as many.
        """
        entries, spec = self.entries(name), self.spec(name)
        if not entries or not spec.bucket_by:
            return self.replace(name, change(self._open(name, entries)))
        buckets = self._buckets(name)
        folders = {f"{BUCKET}={r[0]}" for r in keys.select(self._bucket(name, buckets)).distinct().collect()}
        touched = [e for e in entries if e.partition("/")[2] in folders]
        if any(path_size(self.spark, f"{self.path(name)}/data/{e}") > BUCKET_BYTES for e in touched):
            rest = self._open(name, [e for e in entries if e not in touched])
            self._commit(name, self._write(name, rest.unionByName(change(self._open(name, touched))), 2 * buckets))
        elif folders:
            self.replace_partitions(name, change(self._open(name, touched)), sorted(folders))

    def replace_partitions(self, name: str, df: DataFrame, partitions: list[str]) -> None:
        """Replace whole partitions (``column=value``) by the rows of ``df``, which must be theirs.

        All change in one step, those left without rows included; other partitions keep their files.
        """
        new = self._write(name, df)
        gone = set(partitions)
        self._commit(name, [*(e for e in self.entries(name) if e.partition("/")[2] not in gone), *new])

    def register(self, name: str, database: str | None = None) -> bool:
        """Make the table readable by name, as in ``spark.table("gold.dim_customer")``.

        The database defaults to the table's layer. The name follows every later write of any ``Warehouse``
        on this root. Returns False if it did already; a name that another root has is taken over.
        """
        self.create(name)
        database = database or self.spec(name).layer
        if self._catalog_table(name, database):
            return False
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        write_text(self.spark, f"{self.path(name)}/_names/{uuid.uuid4().hex}", database)
        self._publish(name, self.entries(name))
        return True

    def _databases(self, name: str) -> set[str]:
        folder = f"{self.path(name)}/_names"
        return {read_text(self.spark, f"{folder}/{f}") for f in list_files(self.spark, folder)}

    def _catalog_table(self, name: str, database: str | None = None) -> dict[str, str]:
        """By database, the catalog table behind the name, where the name stands for this root's table."""
        found = {}
        for db in self._databases(name) & ({database} if database else self._databases(name)):
            view = f"`{db}`.`{self.spec(name).known_as or name}`"
            if self.spark.catalog.tableExists(view):
                props = {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {view}").collect()}
                if props.get("starforge.path") == self.path(name):
                    found[db] = props["starforge.table"]
        return found

    def _publish(self, name: str, entries: list[str]) -> None:
        """Let the table's names show the given folders.

        They become partitions of a new catalog table. The name is a view, which moves to that table in one
        step; dropping the old one drops no files.
        """
        spec, old = self.spec(name), self._catalog_table(name)
        columns = {f.name: f"{quoted(f.name)} {f.dataType.simpleString()}" for f in spec.stored_schema.fields} | {BUCKET: f"{BUCKET} string"}
        inner = [c for c in columns if c not in spec.folders_by and c != BUCKET]
        by = ["part", *spec.folders_by]
        ddl = ", ".join([*(columns[c] for c in inner), "part string", *(columns[c] for c in spec.folders_by)])
        comment = spec.comment.replace("'", "\\'")
        for db in self._databases(name):
            table, view = f"`{db}`.`{name}__{uuid.uuid4().hex}`", f"`{db}`.`{spec.known_as or name}`"
            self.spark.sql(f"CREATE TABLE {table} ({ddl}) USING parquet PARTITIONED BY ({', '.join(by)}) LOCATION '{self.path(name)}/data'")
            for at in range(0, len(entries), 500):
                parts = [", ".join(f"{k}='{v}'" for k, v in (p.split("=", 1) for p in e.split("/"))) for e in entries[at : at + 500]]
                places = " ".join(f"PARTITION ({p}) LOCATION '{self.path(name)}/data/{e}'" for p, e in zip(parts, entries[at : at + 500]))
                self.spark.sql(f"ALTER TABLE {table} ADD {places}")
            properties = spec.properties | {"starforge.path": self.path(name), "starforge.table": table}
            props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
            self.spark.sql(f"CREATE OR REPLACE VIEW {view} COMMENT '{comment}' TBLPROPERTIES ({props}) AS SELECT {', '.join(map(quoted, spec.columns))} FROM {table}")
            if db in old:
                self.spark.sql(f"DROP TABLE IF EXISTS {old[db]}")


def path_size(spark: SparkSession, path: str) -> int:
    """Bytes stored under a path."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage: write it as Parquet in the shared checkpoint
    folder and read it back.

    Unlike ``Dataset.checkpoint``, the result claims no partitioning, so later joins plan their
    own exchanges instead of trusting a partitioning that adaptive execution may have changed.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/starforge-stage/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
