"""The day's raw extracts, stored as Parquet tables in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LICENSE_EXTRACT = "license_extract"
OWNER_EXTRACT = "owner_extract"
API_PAGES = "api_pages"
# Responses of the licenses endpoint since the day's extracts.
API_LICENSE_PAGES = "api_license_pages"
# The extracts of the day after.
NEXT_LICENSE_EXTRACT = "license_extract_next"
NEXT_OWNER_EXTRACT = "owner_extract_next"


def extract_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One extract as stored; the schema comes from the Parquet footers."""
    return spark.read.parquet(extract_path(folder, name))


def read_licenses(spark: SparkSession, folder: str) -> DataFrame:
    return read_extract(spark, folder, LICENSE_EXTRACT)


def read_owners(spark: SparkSession, folder: str) -> DataFrame:
    return read_extract(spark, folder, OWNER_EXTRACT)


def read_api_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_extract(spark, folder, API_PAGES)
