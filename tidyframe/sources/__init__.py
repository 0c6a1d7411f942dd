"""Reading and writing tables: the day's extracts, CSV files, Parquet datasets,
and paged JSON API responses."""
