"""Typed table access.

A :class:`Catalog` reads each business table from a folder with the schema
declared in :mod:`parcelworks.schema`. The stored schema is compared with the
declared one first, file by file; a column that is missing, extra or of another
type in any file is an error, never a silent cast or a column of nulls.

Raw exports may repeat an order row identically. ``Catalog.orders`` removes
those copies with one aggregation keyed on ``id`` (a uniform key, so the
shuffle is even and partially aggregated map-side). A catalog over a clean
snapshot written by :mod:`parcelworks.sources.snapshot` skips that step.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelworks.schema import COURIER_ROLE, MAY_REPEAT_ROWS, SCHEMAS, STAFF_WORKING
from parcelworks.session import ensure_utc, fit_partitions

# Columns a snapshot adds as folder partitions; they are not part of a table's schema.
PARTITION_COLUMNS: frozenset[str] = frozenset({"created_month"})

# Files whose footers are read at the same time, each by a small Spark job.
SCHEMA_READERS = 16

_checked: dict[tuple[int, str], list[str]] = {}


def drop_copies(df: DataFrame, key: str = "id") -> DataFrame:
    """Keep identical repeated rows once.

    Copies share every value, so the distinct rows are found by hashing on
    ``key`` (a near-unique key, so the shuffle is even) and a hash aggregate
    over all columns inside each partition; the result stays partitioned by
    ``key`` for the joins that follow.
    """
    return df.repartition(key).distinct()


class SchemaMismatchError(ValueError):
    """A stored table does not have the declared columns and types."""


def _types_only(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields if f.name not in PARTITION_COLUMNS]


def _compare_schemas(name: str, path: str, stored: StructType) -> None:
    want = _types_only(SCHEMAS[name])
    have = _types_only(stored)
    if sorted(want) != sorted(have):
        missing = sorted(set(want) - set(have))
        extra = sorted(set(have) - set(want))
        raise SchemaMismatchError(
            f"table {name} at {path}: declared columns missing or retyped {missing}, unexpected {extra}"
        )


def check_schema(spark: SparkSession, name: str, path: str, every_file: bool = True) -> None:
    """Raise :class:`SchemaMismatchError` unless ``path`` stores ``name``'s declared schema.

    Spark takes a dataset's schema from one of its files and reads a column that
    another file lacks as nulls, so each file is compared on its own. Files seen
    before are not read again. ``every_file=False`` trusts a dataset that one
    job wrote as a whole.
    """
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":  # an empty partitioned table has no files
            return
        raise
    files = stored.inputFiles() if every_file else []
    key = (id(spark), path)
    if _checked.get(key) == files:
        return
    _compare_schemas(name, path, stored.schema)
    if len(files) > 1:
        new = set(files) - set(_checked.get(key, []))
        with ThreadPoolExecutor(SCHEMA_READERS) as readers:
            for file, schema in readers.map(lambda f: (f, spark.read.parquet(f).schema), sorted(new)):
                _compare_schemas(name, file, schema)
    _checked[key] = files


class Catalog:
    """The business tables of one data folder.

    ``root`` holds one Parquet dataset per table, named ``<table><suffix>``.
    ``clean`` states that ids are already unique (a published snapshot).
    ``feed`` is the path of the change feed if it lies elsewhere, as it does
    when the next batch is applied to the last snapshot.
    """

    def __init__(self, spark: SparkSession, root: str, *, suffix: str = ".parquet", clean: bool = False, feed: str | None = None):
        ensure_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix
        self.clean = clean
        self.feed = feed
        fit_partitions(spark, self.stored_bytes())

    def stored_bytes(self) -> int:
        """Size of all tables in the folder, and of the change feed."""
        hadoop = self.spark.sparkContext._jsc.hadoopConfiguration()
        size = 0
        for name in SCHEMAS:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
            files = path.getFileSystem(hadoop)
            if files.exists(path):
                size += files.getContentSummary(path).getLength()
        return size

    def path(self, name: str) -> str:
        if name == "change_feed" and self.feed:
            return self.feed
        return f"{self.root}/{name}{self.suffix}"

    def table(self, name: str, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
        """All stored rows of ``name`` with the declared schema, optionally projected."""
        path = self.path(name)
        check_schema(self.spark, name, path, every_file=not self.clean)
        schema = SCHEMAS[name]
        df = self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
        if columns is not None:
            df = df.select(*columns)
        return df

    def stored(self, name: str) -> DataFrame | None:
        """The table ``name``, or None if the folder has none."""
        try:
            return self.table(name)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def distinct_rows(self, name: str, columns: list[str] | tuple[str, ...] | None = None, key: str = "id") -> DataFrame:
        """Rows of ``name`` with identical repeated rows kept once.

        Only tables whose export may repeat rows pay for the de-duplication,
        and only when the catalog is not a clean snapshot. Copies are identical,
        so keeping one row per key keeps every distinct row.
        """
        cols = None if columns is None else list(dict.fromkeys([key, *columns]))
        df = self.table(name, cols)
        if self.clean or name not in MAY_REPEAT_ROWS:
            return df
        return drop_copies(df, key)

    def drop_copies(self, df: DataFrame, key: str = "id") -> DataFrame:
        """``df`` (rows of a table that may repeat) with copies once; a no-op on a clean snapshot."""
        return df if self.clean else drop_copies(df, key)

    def orders(self, *columns: str) -> DataFrame:
        """Distinct orders (identical repeated rows once), projected to ``columns`` plus ``id``."""
        return self.distinct_rows("delivery_orders", list(columns) if columns else None)

    def orders_matching(self, keys: DataFrame, columns: list[str] | tuple[str, ...] = (), on: str = "id") -> DataFrame:
        """Distinct orders whose ``on`` column is among the values of ``keys``' first column.

        The semi join runs before the copies are removed, so a batch of
        requests reads and de-duplicates only the orders it names.
        """
        wanted = keys.select(F.col(keys.columns[0]).alias("_key")).filter(F.col("_key").isNotNull()).distinct()
        rows = self.table("delivery_orders", list(dict.fromkeys(["id", on, *columns])))
        rows = rows.join(wanted, rows[on] == wanted["_key"], "left_semi")
        return self.drop_copies(rows)

    def order_ids(self, alias: str = "id") -> DataFrame:
        """Distinct order ids (partially aggregated before the shuffle)."""
        ids = self.table("delivery_orders", ["id"])
        if not self.clean:
            ids = ids.distinct()
        return ids.select(F.col("id").alias(alias))

    def lookup_ids(self, table: str, column: str, values: list[str] | tuple[str, ...]) -> DataFrame:
        """Ids of a lookup table whose ``column`` equals one of ``values`` exactly."""
        return self.table(table, ["id", column]).filter(F.col(column).isin(list(values))).select("id")

    def couriers(self, *columns: str, working_only: bool = False) -> DataFrame:
        """Staff whose role is the role named ``courier`` (and, optionally, who work)."""
        cols = list(dict.fromkeys(["id", "role_id", *columns, *(["status"] if working_only else [])]))
        staff = self.table("staff", cols)
        if working_only:
            staff = staff.filter(F.col("status") == STAFF_WORKING)
        roles = self.lookup_ids("staff_roles", "name", [COURIER_ROLE])
        return staff.join(roles, staff["role_id"] == roles["id"], "left_semi").select("id", *columns)


def scan_table(catalog: Catalog, name: str, columns: list[str] | None = None) -> DataFrame:
    """Typed scan of one business table, every stored row, optionally projected."""
    return catalog.table(name, columns)
