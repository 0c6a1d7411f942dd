"""CSV files as downloaded: owners in the default dialect with inferred types,
licenses in a strict dialect where every column is text.

``multiLine`` files cannot be split, so each file is read by one task; a day's
extract split into several files is read in parallel. Write the parsed rows to
Parquet once and derive everything else from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv_inferred(
    spark: SparkSession, path: str, schema: StructType | str | None = None, **dialect: str
) -> DataFrame:
    """Headered CSV in the default dialect; column types inferred unless a schema is given.

    Inference makes a pass over the data and may turn a key such as ``007`` into
    the number 7; pass a schema with a string key to keep keys as written. The
    default dialect escapes quotes with a backslash and reads one line per
    record; pass reader options (``escape='"'``, ``multiLine=True``, ...) for
    files written otherwise. Short rows are padded with NULL, long rows truncated.
    """
    reader = spark.read.option("header", True).options(**dialect)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def read_csv_strict(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Headered CSV with every column as text, ``""`` escapes and quoted line breaks.

    A record with more or fewer fields than the header fails the job when the
    rows are read (Spark reads lazily: at the first action).

    Records with quoted line breaks can only be found by reading a file from its
    start, so each file is one task. ``multi_line=False`` makes large files
    splittable across tasks, for files known to hold no line break inside a value;
    such a value would be read as broken records, which this strict mode rejects.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("mode", "FAILFAST")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        # Else an action that needs few columns would not look at the others and pass bad records.
        .option("columnPruning", False)
        .csv(path)
    )
