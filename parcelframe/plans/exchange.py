"""Exchange jobs: the extract as CSV text, and the extract from a database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from parcelframe import schemas
from parcelframe.plans.extract import build_extract, current_extract, listed, source_key
from parcelframe.plans.extract_sql import EXTRACT_LISTED_SQL
from parcelframe.session import job_path
from parcelframe.sources import csv, jdbc, versioned


def export_root(spark: SparkSession, source_dir: str) -> str:
    return job_path(spark, "extract-csv", source_key(spark, source_dir))


def export_extract(spark: SparkSession, source_dir: str) -> str:
    """Write the full extract as headed CSV files in a new version folder; returns it."""
    return csv.write_csv(current_extract(spark, source_dir), export_root(spark, source_dir))


def export_extract_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the extract as CSV and return its listed columns read back from the files."""
    path = export_extract(spark, source_dir)
    read = csv.read_csv(spark, path, schemas.EXTRACT)
    if not read.rejected.isEmpty():
        raise RuntimeError(f"rows of the export cannot be read back: {path}")
    return listed(read.rows)


def load_extract_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the newest complete CSV export with the extract schema (exporting first if none).

    Rows that fail to parse are written to a quarantine folder and left out.
    """
    root = export_root(spark, source_dir)
    path = versioned.latest_complete(spark, root) or export_extract(spark, source_dir)
    read = csv.read_csv(spark, path, schemas.EXTRACT)
    csv.quarantine(spark, read, root + "-rejected")
    return listed(read.rows)


def jdbc_parcel_extract(spark: SparkSession, url: str,
                        properties: Mapping[str, str] | None = None,
                        num_partitions: int = 8, output_root: str | None = None) -> DataFrame:
    """Build the extract from the nine tables of a database, save it and return its listed columns."""
    extract = build_extract(jdbc.read_sources(spark, url, num_partitions, properties))
    root = output_root or job_path(spark, "extract-jdbc")
    path = versioned.write_version(extract, root)
    return listed(spark.read.schema(schemas.EXTRACT).parquet(path))


# Both CSV jobs return the listed columns of the extract, unchanged by the round trip.
EXPORT_EXTRACT_CSV_SQL = EXTRACT_LISTED_SQL
LOAD_EXTRACT_CSV_SQL = EXTRACT_LISTED_SQL
