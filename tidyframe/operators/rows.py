"""Row filters: keyless rows and whole-row duplicates; digests of rows and what they tell of two tables."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, TimestampType

from tidyframe.functions.text import column
from tidyframe.storage import stored

DIGEST = "__row_digest"


def drop_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep rows whose listed key columns are all non-NULL; '' and NaN count as present."""
    return df.where(reduce(and_, [column(key).isNotNull() for key in keys]))


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; NULL equals NULL and NaN equals NaN.

    Spark plans this as a partial aggregate before the shuffle, so a row copied
    many times collapses on the map side and a hot group of copies costs no skew.
    """
    return df.distinct()


def row_digest(df: DataFrame) -> DataFrame:
    """Add a digest that equal rows share: NULL and '' kept apart, NaN equal to NaN.

    Like a batch ``distinct``, -0.0 is first normalized to 0.0 so the two count as one value.
    """
    floats = [f for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    if floats:
        df = df.withColumns(
            {
                f.name: F.when(column(f.name) == 0, F.lit(0.0).cast(f.dataType)).otherwise(column(f.name))
                for f in floats
            }
        )
    # Zoned timestamps enter as epoch microseconds, so the digest does not depend on
    # the session time zone of the run that computes it.
    fields = [
        F.unix_micros(column(f.name)).alias(f.name) if isinstance(f.dataType, TimestampType) else column(f.name)
        for f in df.schema.fields
    ]
    return df.withColumn(DIGEST, F.sha2(F.to_json(F.struct(*fields)), 256))


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that only one of two tables of equal columns holds, with ``change`` 'dropped' or 'added'.

    Rows are equal if all columns are (NULL equals NULL); how often a row is repeated doesn't
    matter. Only digests of all rows move between machines. Those of one side are stored, and
    are few when the tables differ little, so the rows themselves are found in one more scan.
    """
    sides = [row_digest(df).select(DIGEST, F.lit(new).alias("new")) for df, new in ((before, False), (after, True))]
    once = sides[0].union(sides[1]).groupBy(DIGEST).agg(F.min("new").alias("new"), F.max("new").alias("also")).where("new = also")
    once = stored(once.select(DIGEST, "new"), "row-changes")

    def of_side(df: DataFrame, new: bool) -> DataFrame:
        found = row_digest(df).join(once.where(F.col("new") == new), DIGEST, "left_semi").dropDuplicates([DIGEST])
        return found.drop(DIGEST).withColumn("change", F.lit("added" if new else "dropped"))

    return of_side(before, False).union(of_side(after, True))
