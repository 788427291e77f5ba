"""Relational database connector: business tables read and written over JDBC.

Reads are split into ``partitions`` parallel range queries on ``id``; the
bounds come from one ``min``/``max`` query pushed to the database. Writes use
batched inserts from every partition. The caller supplies the JDBC URL,
credentials and driver class (the driver jar must be on the classpath).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.schema import SCHEMAS


def jdbc_options(url: str, table: str, user: str | None = None, password: str | None = None, driver: str | None = None) -> dict[str, str]:
    options = {"url": url, "dbtable": table}
    if user is not None:
        options["user"] = user
    if password is not None:
        options["password"] = password
    if driver is not None:
        options["driver"] = driver
    return options


def id_bounds(spark: SparkSession, options: dict[str, str]) -> tuple[int, int] | None:
    """(min id, max id) of the table, computed by the database."""
    q = dict(options)
    q["query"] = f"SELECT MIN(id) AS lo, MAX(id) AS hi FROM {q.pop('dbtable')}"
    row = spark.read.format("jdbc").options(**q).load().first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_table(spark: SparkSession, name: str, options: dict[str, str], partitions: int = 8) -> DataFrame:
    """Read business table ``name`` in ``partitions`` id ranges, cast to its declared schema."""
    reader = spark.read.format("jdbc").options(**options)
    bounds = id_bounds(spark, options)
    if bounds is not None and partitions > 1:
        reader = reader.options(
            partitionColumn="id", lowerBound=str(bounds[0]), upperBound=str(bounds[1] + 1), numPartitions=str(partitions)
        )
    df = reader.load()
    schema = SCHEMAS[name]
    lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_table(df: DataFrame, options: dict[str, str], mode: str = "append", batch_size: int = 10000) -> None:
    """Write ``df`` to the table named in ``options`` with batched inserts."""
    df.write.format("jdbc").options(**options).option("batchsize", str(batch_size)).mode(mode).save()
