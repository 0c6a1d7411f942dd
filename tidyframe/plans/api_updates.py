"""What the API delivered: licenses in the shape of the clean ones, and who owned each at the time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyframe.functions.parsing import parse_api_day
from tidyframe.operators.as_of import last_known
from tidyframe.operators.casting import parse_doubles, parse_ints
from tidyframe.operators.columns import trim_strings
from tidyframe.plans.specs import LICENSES, TableSpec
from tidyframe.sources.api_log import LICENSE_FIELDS, OWNER_FIELDS, delivered_pages, delivered_records
from tidyframe.storage import stored

#: The API's names of columns that the extract names otherwise.
RENAMED = {"license_start_date": "license_term_start_date", "expiration_date": "license_term_expiration_date"}
#: What tells which of several records of a license is the last.
ORDER = ("fetched_at", "fetch_id", "page_offset", "record_index")


def latest_license_records(log: DataFrame, spec: TableSpec = LICENSES) -> DataFrame:
    """The last record that complete runs delivered of each ``id``, trimmed and typed.

    Records without an ``id`` are ignored. The last one is taken by partial aggregates, so a
    record that every run delivers again costs a row a task.
    """
    fields = [*LICENSE_FIELDS, "license_status_change_date"]
    records = trim_strings(delivered_records(log, "licenses", fields, of_page=("fetched_at",)))
    values = F.struct(*[F.col(f) for f in fields])
    latest = records.where("id is not null").groupBy(F.col("id").alias("of")).agg(F.max_by(values, F.struct(*ORDER)).alias("last"))
    named = latest.select("last.*").withColumnsRenamed(RENAMED)
    dates = {c: parse_api_day(F.col(c)) for c in spec.date_columns if c in named.columns}
    return named.withColumns(dates).transform(parse_ints, spec.int_columns).transform(parse_doubles, spec.double_columns)


def owners_at_delivery(license_logs: dict[str, DataFrame], owner_log: DataFrame) -> DataFrame:
    """Every delivered license record with the owners on file when it was fetched.

    ``license_logs`` gives the logs of license pages by name. On file are the owners of the
    account in the last complete owners run that delivered the account and had ended by
    then, so owners delivered later never change a row. A license without any keeps one row.
    """
    licenses = reduce(
        DataFrame.union,
        [
            delivered_records(log, "licenses", LICENSE_FIELDS, of_page=("fetched_at",)).select(F.lit(name).alias("log"), "*")
            for name, log in license_logs.items()
        ],
    )
    owners = delivered_records(owner_log, "owners", OWNER_FIELDS).where("account_number is not null")
    owners = stored(owners.select(F.col("fetch_id").alias("owners_fetch_id"), *OWNER_FIELDS).distinct(), "api-owners")
    ends = delivered_pages(owner_log.where("endpoint = 'owners'")).groupBy(F.col("fetch_id").alias("owners_fetch_id"))
    runs = owners.select("account_number", "owners_fetch_id").distinct().join(ends.agg(F.max("fetched_at").alias("fetched_at")), "owners_fetch_id")

    on_file = last_known(licenses, runs, "account_number", "fetched_at", "owners_fetch_id")
    named = on_file.join(owners.withColumnRenamed("legal_name", "owner_legal_name"), ["account_number", "owners_fetch_id"])
    merged = licenses.join(named, ["account_number", "fetched_at"], "left")
    merged = merged.withColumn("legal_name", F.coalesce("legal_name", "owner_legal_name"))
    of_owner = [f for f in OWNER_FIELDS if f not in ("account_number", "legal_name")]
    return merged.select("log", "fetch_id", "page_offset", "record_index", *LICENSE_FIELDS, "owners_fetch_id", *of_owner)
