"""Publishing the daily snapshot: two raw datasets, two clean ones and the merge.

Each layer is derived from the Parquet just written for the layer below, so
every dataset is computed once: the raw extracts are parsed once (a strict CSV
read fails here, before anything clean is written), the cleaning shuffles run
once, and the merge reads the clean tables from storage. The written tables also
cut the lineage, so a lost executor recomputes at most one layer.

:func:`publish_snapshot` overwrites the datasets in place, then validates them.
:func:`publish_snapshot_atomic` writes each run under its own folder, validates
it there and only then records it in an append-only manifest table; readers
resolve the current snapshot through the manifest, so they never see a partial
or unvalidated run, and a failed run leaves the previous snapshot current.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyframe.operators.checks import Contract, enforce, parquet_if_written, validation_report
from tidyframe.functions.text import column
from tidyframe.operators.joins import pairing_tasks
from tidyframe.operators.rows import row_changes
from tidyframe.plans import cleaning, merging
from tidyframe.sources.csv import read_csv_inferred, read_csv_strict
from tidyframe.sources.parquet import read_parquet, write_parquet_overwrite

RAW_OWNERS = "original_business_owners"
RAW_LICENSES = "original_business_licenses"
OWNERS = "business_owners"
LICENSES = "business_licenses"
MERGED = "business_license_owners"
DATASETS = [RAW_OWNERS, RAW_LICENSES, OWNERS, LICENSES, MERGED]

# What each published dataset promises.
CONTRACTS = {
    OWNERS: Contract(required=("account_number", "full_name")),
    LICENSES: Contract(required=("account_number", "license_id"), not_null=("account_number", "license_id")),
    MERGED: Contract(required=("account_number", "license_id"), not_null=("account_number", "license_id")),
}

T = TypeVar("T")


def locations(base: str) -> dict[str, str]:
    return {name: f"{base.rstrip('/')}/{name}" for name in DATASETS}


def _write_together(writes: list[tuple[DataFrame, str]]) -> None:
    """Submit independent writes as concurrent Spark jobs and wait for all; the first failure raises."""
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for future in [pool.submit(write_parquet_overwrite, df, path) for df, path in writes]:
            future.result()


def write_snapshot(
    spark: SparkSession, raw_owners: DataFrame, raw_licenses: DataFrame, base: str, strict_name: bool = False
) -> dict[str, str]:
    """Write the five datasets under ``base``, each replacing what its folder held.

    The owners and licenses layers do not depend on each other, so each pair is
    written as two concurrent jobs; the merge waits for both clean tables.
    """
    paths = locations(base)
    _write_together([(raw_owners, paths[RAW_OWNERS]), (raw_licenses, paths[RAW_LICENSES])])
    owners = cleaning.clean_owners(read_parquet(spark, paths[RAW_OWNERS]), strict_name=strict_name)
    licenses = cleaning.clean_licenses(read_parquet(spark, paths[RAW_LICENSES]))
    _write_together([(owners, paths[OWNERS]), (licenses, paths[LICENSES])])
    licenses, owners = read_parquet(spark, paths[LICENSES]), read_parquet(spark, paths[OWNERS])
    merged = merging.license_owners(licenses, owners, tasks=pairing_tasks(licenses, owners, merging.KEY))
    write_parquet_overwrite(merged, paths[MERGED])
    return paths


def validate_snapshot(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The validation report for a snapshot's locations."""
    return validation_report(spark, paths, CONTRACTS, DATASETS)


def publish_snapshot(
    spark: SparkSession, raw_owners: DataFrame, raw_licenses: DataFrame, base: str
) -> dict[str, str]:
    """Write the five datasets in place under ``base``, validate them, fail on any failed check."""
    paths = write_snapshot(spark, raw_owners, raw_licenses, base)
    enforce(validate_snapshot(spark, paths))
    return paths


def script_snapshot(
    spark: SparkSession, raw_owners: DataFrame, raw_licenses: DataFrame, base: str
) -> dict[str, str]:
    """The standalone variant: strict display names, five datasets written, nothing validated."""
    return write_snapshot(spark, raw_owners, raw_licenses, base, strict_name=True)


def _manifest(base: str) -> str:
    return f"{base.rstrip('/')}/manifest"


def stage_snapshot(spark: SparkSession, raw_owners: DataFrame, raw_licenses: DataFrame, base: str) -> tuple[str, str]:
    """Write and validate a run apart from the current snapshot; its run id and location.

    The run's datasets go to ``base/runs/<run id>``. Readers don't see them before
    :func:`make_current`; a failed write or check raises.
    """
    run_id = time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:12]
    run_base = f"{base.rstrip('/')}/runs/{run_id}"
    enforce(validate_snapshot(spark, write_snapshot(spark, raw_owners, raw_licenses, run_base)))
    return run_id, run_base


def make_current(spark: SparkSession, base: str, run_id: str, run_base: str) -> None:
    """Let readers see a staged run: one row is appended to the manifest table ``base/manifest``."""
    entry = spark.createDataFrame(
        [(run_id, run_base)], "run_id string, location string"
    ).withColumn("published_at", F.current_timestamp())
    entry.write.mode("append").parquet(_manifest(base))


def publish_snapshot_atomic(
    spark: SparkSession, raw_owners: DataFrame, raw_licenses: DataFrame, base: str
) -> dict[str, str]:
    """Write a run apart from the current snapshot, validate it, then make it current.

    A failed write or check raises before that, leaving the previous snapshot current.
    """
    run_id, run_base = stage_snapshot(spark, raw_owners, raw_licenses, base)
    make_current(spark, base, run_id, run_base)
    return locations(run_base)


def current_snapshot(spark: SparkSession, base: str) -> dict[str, str] | None:
    """Locations of the most recently published run under ``base``, or None if there is none."""
    manifest = parquet_if_written(spark, _manifest(base))
    if manifest is None:
        return None
    latest = manifest.orderBy(F.col("published_at").desc(), F.col("run_id").desc()).limit(1).collect()
    return locations(latest[0]["location"]) if latest else None


def snapshot_changes(spark: SparkSession, current: dict[str, str], staged: dict[str, str], key: str = "account_number") -> DataFrame:
    """Clean license and owner rows that only one of two runs holds, for review before the new one becomes current.

    ``change`` is 'dropped' for rows of the current run and 'added' for those of the staged
    one; an altered row counts as both. Columns that a dataset lacks are NULL. Nothing that
    either run wrote is changed.
    """
    parts = [
        row_changes(read_parquet(spark, current[name]), read_parquet(spark, staged[name])).withColumn("dataset", F.lit(name))
        for name in (LICENSES, OWNERS)
    ]
    changes = parts[0].unionByName(parts[1], allowMissingColumns=True)
    shared = [c for c in parts[0].columns if c in parts[1].columns and c not in (key, "dataset", "change")]
    first = [key, "dataset", "change", *shared]
    return changes.select(*first, *[column(c) for c in changes.columns if c not in first])


def with_retries(run: Callable[[], T], retries: int = 3, delay_seconds: float = 60.0) -> T:
    """Run ``run``; after a failure wait ``delay_seconds`` and run it again, up to ``retries`` times.

    Every dataset write replaces its folder, so a rerun leaves the same datasets
    as one uninterrupted run, whatever a stopped attempt left behind.
    """
    for _ in range(retries):
        try:
            return run()
        except Exception:
            time.sleep(delay_seconds)
    return run()


def catalog(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Per dataset: its location, row count and column count, read from what was written."""
    parts = []
    for name, location in paths.items():
        df = read_parquet(spark, location)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("dataset"),
                F.lit(location).alias("location"),
                F.col("rows").cast("bigint"),
                F.lit(len(df.columns)).cast("int").alias("columns"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def publish_snapshot_from_csv(
    spark: SparkSession, owners_csv: str, licenses_csv: str, base: str, text_keys: bool = False
) -> dict[str, str]:
    """The daily job from the two downloaded files: owners with inferred types, licenses strict.

    Type inference turns account numbers into decimals as soon as one is padded, and then
    no owner joins; with ``text_keys=True`` the owners are read strictly, too, as text.
    """
    owners = (read_csv_strict if text_keys else read_csv_inferred)(spark, owners_csv)
    return publish_snapshot(spark, owners, read_csv_strict(spark, licenses_csv), base)
