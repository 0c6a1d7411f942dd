"""Licenses that arrive without an account number, and would drop out of the daily merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyframe.functions.text import column
from tidyframe.plans.cleaning import keyed_licenses, typed_licenses
from tidyframe.plans.specs import LICENSES, TableSpec


def recover_lost_licenses(raw: DataFrame, spec: TableSpec = LICENSES, site: str = "license_number") -> DataFrame:
    """Clean license rows whose missing account number the other terms of their site tell.

    All terms of one account's site share a license number. If the other rows with it hold
    exactly one account number, a row without one ('' included) takes that. Recovered rows
    count once, and not at all if the clean licenses already hold them. Rows without a
    usable license id or a license number stay lost.
    """
    licenses = typed_licenses(raw, spec).where(column(site) != "")
    account = F.nullif(column(spec.key), F.lit(""))
    lost = licenses.where(account.isNull() & column("license_id").isNotNull())
    holders = licenses.groupBy(site).agg(F.min(account).alias("holder"), F.max(account).alias("last"))
    holders = holders.where("holder = last").select(site, "holder")
    recovered = lost.join(holders, site).withColumn(spec.key, F.col("holder")).select(*map(column, licenses.columns))
    return recovered.subtract(keyed_licenses(raw, spec))
