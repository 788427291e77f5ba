"""Ready-made data-quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelworks.operators import integrity, quality
from parcelworks.sources.tables import Catalog


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Primary and unique key violations of every business table."""
    return integrity.check_unique(Catalog(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Orphan references of every foreign key."""
    return integrity.check_foreign_keys(Catalog(spark, root))


def integrity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts per key."""
    return integrity.integrity_summary(Catalog(spark, root))


def validate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Form validation of the stored client accounts."""
    return integrity.validate_client_accounts(Catalog(spark, root))


def change_log(spark: SparkSession, root: str) -> DataFrame:
    """Client accounts changed by the client updates of the change feed."""
    return integrity.change_log(Catalog(spark, root))


JOBS = ("check_unique", "check_foreign_keys", "integrity_summary", "validate_rows", "change_log")


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Payments that disagree with their order or are recorded inconsistently."""
    return quality.payment_reconciliation(Catalog(spark, root))


def lifecycle_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose stage times or courier do not fit their status."""
    return quality.lifecycle_anomalies(Catalog(spark, root))


JOBS = JOBS + ("payment_reconciliation", "lifecycle_anomalies")
