"""A stored table whose rows later deliveries update by key.

Rows lie in buckets by a hash of their key. An update writes the buckets that its keys fall
in anew, to a folder of its own, and then adds one line to a manifest, which makes that
folder the current one for these buckets. So readers never see half an update, an update
that fails can be run again, and the files of all other buckets stay as they were.

One writer at a time: two updates at once would each build on the table before both.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from tidyframe.functions.text import column
from tidyframe.operators.checks import parquet_if_written
from tidyframe.operators.rows import dedupe_rows, drop_null_keys
from tidyframe.storage import stored

#: Buckets of a new table. An update rewrites whole buckets, so a large table wants many.
BUCKETS = 256
BUCKET = "key_bucket"
_LINE = "version int, folder string, buckets array<int>, key string, total int, columns string"


def _bucket(key: str, total: int) -> Column:
    return F.pmod(F.xxhash64(column(key)), F.lit(total)).cast("int")


def _manifest(spark: SparkSession, base: str) -> list:
    """The updates so far, latest first."""
    lines = parquet_if_written(spark, f"{base}/manifest", _LINE)
    return [] if lines is None else lines.orderBy(F.desc("version")).collect()


def _add_version(rows: DataFrame, base: str, version: int, buckets: list[int], key: str, total: int) -> None:
    folder = f"{base}/versions/{version}-{uuid.uuid4().hex[:12]}"
    # Rebalancing gathers a bucket in few files, and still splits one that a frequent key fills.
    placed = rows.withColumn(BUCKET, _bucket(key, total)).hint("rebalance", F.col(BUCKET))
    placed.write.partitionBy(BUCKET).parquet(folder)
    line = (version, folder, buckets, key, total, rows.schema.json())
    rows.sparkSession.createDataFrame([line], _LINE).coalesce(1).write.mode("append").parquet(f"{base}/manifest")


def _rows_in(spark: SparkSession, manifest: list, wanted: Iterable[int]) -> DataFrame:
    """The current rows of the wanted buckets, each read from the last version that wrote it."""
    schema = StructType.fromJson(json.loads(manifest[0]["columns"]))
    missing, found = set(wanted), None
    for line in manifest:
        if here := missing.intersection(line["buckets"]):
            missing -= here
            version = spark.read.schema(StructType([*schema.fields]).add(BUCKET, IntegerType())).parquet(line["folder"])
            part = version.where(F.col(BUCKET).isin(sorted(here))).drop(BUCKET)
            found = part if found is None else found.union(part)
    return found


def create(rows: DataFrame, base: str, key: str, buckets: int = BUCKETS) -> None:
    """Store ``rows`` under ``base`` as a table that can be updated by ``key``."""
    base = base.rstrip("/")
    if _manifest(rows.sparkSession, base):
        raise ValueError(f"{base} already holds a table")
    _add_version(rows, base, 0, list(range(buckets)), key, buckets)


def read(spark: SparkSession, base: str) -> DataFrame:
    """The table as the last finished update left it."""
    manifest = _manifest(spark, base.rstrip("/"))
    if not manifest:
        raise ValueError(f"{base} holds no table")
    return _rows_in(spark, manifest, range(manifest[0]["total"]))


def _changed_rows(held: DataFrame, changes: DataFrame, key: str, required: Iterable[str]) -> DataFrame:
    """The rows of ``held`` after ``changes``; they move between machines once, to meet their changes."""
    change = changes.select(column(key).alias("changed_key"), F.struct(*[column(c) for c in changes.columns]).alias("change"))
    rows = held.select(column(key).alias("held_key"), F.struct(*[column(c) for c in held.columns]).alias("held"))

    def updated(name: str) -> Column:
        if name == key:  # as it was joined, so that equal rows are found where the join left them
            return F.col("held_key")
        return F.coalesce(F.col("change")[name], F.col("held")[name]) if name in changes.columns else F.col("held")[name]

    changed = rows.join(change, F.col("held_key") == F.col("changed_key"), "left").select(*[updated(c).alias(c) for c in held.columns])
    known = rows.select("held_key").distinct()
    added = change.join(known, F.col("changed_key") == F.col("held_key"), "left_anti").select("change.*")
    added = drop_null_keys(added, [key, *required])
    # No added row equals a changed one, since its key is new.
    return dedupe_rows(changed).unionByName(dedupe_rows(added), allowMissingColumns=True)


def update(changes: DataFrame, base: str, required: Iterable[str] = ()) -> None:
    """Apply ``changes``, at most one row a key, to the table under ``base``.

    Every stored row with the key takes the change's non-NULL values and keeps its others.
    A key that isn't stored adds a row, NULL in columns that the change lacks, unless one of
    the ``required`` columns is NULL. Rows that are equal afterwards count once. Changes
    without a key are ignored. Applying the same changes again gives the same table.
    """
    spark, base = changes.sparkSession, base.rstrip("/")
    manifest = _manifest(spark, base)
    if not manifest:
        raise ValueError(f"{base} holds no table")
    key, total = manifest[0]["key"], manifest[0]["total"]
    changes = stored(drop_null_keys(changes, [key]), "table-changes")
    touched = sorted(row[0] for row in changes.select(_bucket(key, total)).distinct().collect())
    if not touched:
        return
    after = _changed_rows(_rows_in(spark, manifest, touched), changes, key, required)
    _add_version(after, base, manifest[0]["version"] + 1, touched, key, total)
