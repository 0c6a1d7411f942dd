"""tidyframe: clean, merge, publish and validate messy tabular extracts on Spark.

The library turns raw extracts (CSV files, Parquet tables or logged JSON API
pages) into clean, typed, deduplicated tables, merges them on a key while
filling gaps in shared columns, writes them as Parquet snapshots and checks the
written datasets against declared contracts. Everything is a DataFrame
transformation on the caller's Spark session.
"""

__version__ = "0.1.0"
