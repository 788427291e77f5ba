"""Working tables and joins shared by the text operators.

Intermediate results that are read more than once are written as Parquet under
the cluster's shared checkpoint folder: the lineage is cut, and a lost executor
costs only the tasks that it ran.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.session import checkpoint_root


def working_path(df: DataFrame, label: str) -> str:
    """A new path for one run's working table in the shared checkpoint folder."""
    return f"{checkpoint_root(df.sparkSession)}/{label}-{uuid.uuid4().hex}"


def write_once(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a working table and read back."""
    path = working_path(df, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_key(key: Column) -> Column:
    """``key`` as an expression of its own.

    A join on it deals both sides anew instead of keeping an aggregation's
    partitioning, which is what lets adaptive execution split a hot key.
    """
    return F.concat(key, F.lit(""))


def fresh_number(key: Column) -> Column:
    """A whole number ``key`` as an expression of its own, like ``fresh_key``.

    Spark keeps a small table that it sends to all executors in a page of up to 64 MB if the join's key is a text,
    but in about as much memory as it needs if the key is one whole number.
    """
    return key.bitwiseXOR(F.lit(1))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
