"""Jobs over a folder holding the day's extracts.

Each function takes ``(spark, folder)``, where ``folder`` holds
``license_extract.parquet``, ``owner_extract.parquet`` and ``api_pages.parquet``,
and returns a lazy DataFrame. Jobs that write datasets put them under the
session's shared work location (see :mod:`tidyframe.storage`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyframe.operators.columns import normalize_column_names, trim_strings
from tidyframe.operators.rows import dedupe_rows, drop_null_keys
from tidyframe.operators.casting import parse_dates, parse_doubles, parse_ints
from tidyframe.operators.checks import enforce, gate_summary, not_null_report
from tidyframe.plans import api_updates, cleaning, history, keyed_table, merging, people, recovery, reports, snapshot, terms
from tidyframe.plans.specs import LICENSES, OWNERS
from tidyframe.sources import api_log
from tidyframe.sources.extracts import (
    API_LICENSE_PAGES,
    API_PAGES,
    LICENSE_EXTRACT,
    NEXT_LICENSE_EXTRACT,
    NEXT_OWNER_EXTRACT,
    extract_path,
    read_extract,
    read_api_pages,
    read_licenses,
    read_owners,
)
from tidyframe.sources.parquet import read_parquet, write_parquet_overwrite
from tidyframe.storage import new_location, stored


def _trimmed_licenses(spark: SparkSession, folder: str) -> DataFrame:
    return read_licenses(spark, folder).transform(trim_strings).transform(normalize_column_names)


# Single operators on the raw extracts.


def trim_strings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every text column of the licenses extract without U+0020 padding."""
    return read_licenses(spark, folder).transform(trim_strings)


def normalize_column_names_job(spark: SparkSession, folder: str) -> DataFrame:
    """The owners extract under cleaned column names."""
    return read_owners(spark, folder).transform(normalize_column_names)


def key_to_string_job(spark: SparkSession, folder: str) -> DataFrame:
    """The owners extract with its join key as unpadded text."""
    return read_owners(spark, folder).transform(cleaning.key_to_string, OWNERS)


def title_case_names_job(spark: SparkSession, folder: str) -> DataFrame:
    """The owners extract with title-cased, trimmed name parts."""
    return read_owners(spark, folder).transform(cleaning.title_case_names, OWNERS)


def full_name_job(spark: SparkSession, folder: str) -> DataFrame:
    """The owners extract with the display name ``Last, First M`` appended."""
    return read_owners(spark, folder).transform(cleaning.with_display_name, OWNERS, False)


def full_name_strict_job(spark: SparkSession, folder: str) -> DataFrame:
    """The owners extract with the strict name ``Last,First M`` appended."""
    return read_owners(spark, folder).transform(cleaning.with_display_name, OWNERS, True)


def parse_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed licenses with the eight date columns typed."""
    return _trimmed_licenses(spark, folder).transform(parse_dates, LICENSES.date_columns)


def parse_ints_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed licenses with the seven integer columns typed."""
    return _trimmed_licenses(spark, folder).transform(parse_ints, LICENSES.int_columns)


def parse_doubles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed licenses with the two coordinate columns typed."""
    return _trimmed_licenses(spark, folder).transform(parse_doubles, LICENSES.double_columns)


def drop_null_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed licenses that carry both an account number and a license id."""
    return _trimmed_licenses(spark, folder).transform(drop_null_keys, list(LICENSES.required))


def dedupe_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """The owners extract with whole-row duplicates removed."""
    return read_owners(spark, folder).transform(dedupe_rows)


# Cleaning recipes and the merge.


def clean_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Clean owners with the display name ``Last, First M``."""
    return cleaning.clean_owners(read_owners(spark, folder))


def clean_owners_strict_name(spark: SparkSession, folder: str) -> DataFrame:
    """Clean owners with the strict display name ``Last,First M``."""
    return cleaning.clean_owners(read_owners(spark, folder), strict_name=True)


def clean_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Clean licenses: trimmed, renamed, typed, keyed and deduplicated."""
    return cleaning.clean_licenses(read_licenses(spark, folder))


def license_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Who owns each license: clean licenses left-joined to clean owners."""
    return merging.license_owners(clean_licenses(spark, folder), clean_owners(spark, folder))


def left_join_on_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean license row paired with each owner of its account, or kept alone."""
    return merging.license_owner_pairs(clean_licenses(spark, folder), clean_owners(spark, folder))


def coalescing_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Clean owners left-joined to clean licenses, filling shared columns from the licenses."""
    return merging.owner_licenses(clean_owners(spark, folder), clean_licenses(spark, folder))


# Reports over the clean tables and the merge.


def license_owner_match_summary(spark: SparkSession, folder: str) -> DataFrame:
    """How well licenses match owners, in one row of counts."""
    return reports.license_owner_match_summary(clean_licenses(spark, folder), clean_owners(spark, folder))


def merged_fanout_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Per license account: license rows, owner rows and the merged rows they yield."""
    return reports.merged_fanout_by_account(clean_licenses(spark, folder), clean_owners(spark, folder))


def top_accounts_by_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty accounts yielding the most merged rows."""
    return reports.top_accounts_by_fanout(merged_fanout_by_account(spark, folder), 20)


def licenses_per_owner_name(spark: SparkSession, folder: str) -> DataFrame:
    """Per owner display name: distinct licenses and accounts in the merge."""
    return reports.licenses_per_owner_name(clean_licenses(spark, folder), clean_owners(spark, folder))


def approx_distinct_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct license ids and accounts in the merge.

    The merge is a left join from the clean licenses: it keeps every license row
    and takes both columns from it, so its distinct values are those of the clean
    licenses, which deduplication took from the keyed rows without removing any
    value. The sketch therefore reads the keyed rows directly: one scan, and a
    shuffle of one sketch per task, instead of the deduplication and the fan-out.
    """
    return reports.approx_distinct_licenses(cleaning.keyed_licenses(read_licenses(spark, folder)))


def approx_top_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts holding at least one percent of the clean license rows."""
    return reports.heavy_accounts(clean_licenses(spark, folder), 0.01)


def conflicting_license_ids(spark: SparkSession, folder: str) -> DataFrame:
    """License ids still on more than one clean license row."""
    return reports.conflicting_license_ids(clean_licenses(spark, folder))


def ownerless_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Clean license rows whose account has no owner on file."""
    return reports.ownerless_licenses(clean_licenses(spark, folder), clean_owners(spark, folder))


def owners_without_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Clean owner rows whose account holds no clean license."""
    return reports.owners_without_licenses(clean_owners(spark, folder), clean_licenses(spark, folder))


def cleaning_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each extract at each cleaning stage."""
    return reports.cleaning_loss_report(read_owners(spark, folder), read_licenses(spark, folder))


def unparseable_values_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per typed license column: present values and those typing turned into NULL."""
    return reports.unparseable_values(_trimmed_licenses(spark, folder))


def clean_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs per column of the clean owners and clean licenses."""
    return reports.null_profile(
        {"business_owners": clean_owners(spark, folder), "business_licenses": clean_licenses(spark, folder)}
    )


def header_collision_check(spark: SparkSession, folder: str) -> DataFrame:
    """Raw headers of either extract that clean to the same column name."""
    return reports.header_collision_report(
        spark, {"licenses": read_licenses(spark, folder), "owners": read_owners(spark, folder)}
    )


# The logged API page responses.


def fetch_owner_records(spark: SparkSession, folder: str) -> DataFrame:
    """Owner records delivered by complete paging runs of the owners endpoint."""
    return api_log.delivered_records(read_api_pages(spark, folder), "owners", api_log.OWNER_FIELDS)


def fetch_license_records(spark: SparkSession, folder: str) -> DataFrame:
    """License records delivered by complete paging runs of the licenses endpoint."""
    return api_log.delivered_records(read_api_pages(spark, folder), "licenses", api_log.LICENSE_FIELDS)


def paged_json_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One row per non-null record field over complete paging runs of both endpoints."""
    return api_log.record_fields(read_api_pages(spark, folder))


def api_page_overlap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per complete run: records delivered and how many of them were distinct."""
    return api_log.run_overlap(read_api_pages(spark, folder))


def api_fetch_runs_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One line per paging run: endpoint, pages, records, time span and outcome."""
    return api_log.runs_summary(read_api_pages(spark, folder))


# Parquet datasets, publishing and validation.


def parquet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses extract read back with its own stored schema."""
    return read_parquet(spark, extract_path(folder, LICENSE_EXTRACT))


def rejected_license_rows(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """License rows the key filter drops, with the reason, written to a quarantine dataset."""
    target = quarantine or f"{new_location(spark, 'quarantine')}/rejected_license_rows"
    write_parquet_overwrite(reports.rejected_license_rows(read_licenses(spark, folder)), target)
    return read_parquet(spark, target)


def _written_snapshot(spark: SparkSession, folder: str, strict_name: bool = False) -> dict[str, str]:
    base = new_location(spark, "snapshot")
    return snapshot.write_snapshot(spark, read_owners(spark, folder), read_licenses(spark, folder), base, strict_name)


def publish_snapshot(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """The daily job: write the five datasets, validate them, return the merge as written."""
    target = base or new_location(spark, "snapshot")
    paths = snapshot.publish_snapshot(spark, read_owners(spark, folder), read_licenses(spark, folder), target)
    return read_parquet(spark, paths[snapshot.MERGED])


def script_snapshot(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """The standalone variant: strict display names, no validation; returns the merge as written."""
    target = base or new_location(spark, "snapshot")
    paths = snapshot.script_snapshot(spark, read_owners(spark, folder), read_licenses(spark, folder), target)
    return read_parquet(spark, paths[snapshot.MERGED])


def publish_snapshot_atomic(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Publish through the manifest so readers only ever see whole, validated runs."""
    target = base or new_location(spark, "published")
    snapshot.publish_snapshot_atomic(spark, read_owners(spark, folder), read_licenses(spark, folder), target)
    current = snapshot.current_snapshot(spark, target)
    return read_parquet(spark, current[snapshot.MERGED])


def snapshot_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The five written datasets with their locations, row counts and column counts."""
    return snapshot.catalog(spark, _written_snapshot(spark, folder))


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every check on the five datasets a run writes."""
    return snapshot.validate_snapshot(spark, _written_snapshot(spark, folder))


def validation_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Fail with every failed check listed, or return one row saying the run validated."""
    checked = snapshot.validate_snapshot(spark, _written_snapshot(spark, folder))
    report = spark.createDataFrame(checked.collect(), checked.schema)  # a row per check, scanned once
    enforce(report)
    return gate_summary(report)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts in the key columns of the raw, clean and merged license data and clean owners."""
    raw_licenses = read_licenses(spark, folder)
    return not_null_report(
        spark,
        {
            snapshot.LICENSES: clean_licenses(spark, folder),
            snapshot.MERGED: license_owners(spark, folder),
            snapshot.RAW_LICENSES: raw_licenses,
            snapshot.OWNERS: clean_owners(spark, folder),
        },
        {
            snapshot.LICENSES: ["account_number", "license_id"],
            snapshot.MERGED: ["account_number", "license_id"],
            snapshot.RAW_LICENSES: ["account_number", "license_id"],
            snapshot.OWNERS: ["account_number"],
        },
    )


# Further reports on the license data.


def latest_license_status(spark: SparkSession, folder: str) -> DataFrame:
    """The current row of each license id: the one with the latest status change."""
    return reports.latest_license_status(clean_licenses(spark, folder))


def api_extract_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """License ids delivered by complete API runs compared with the clean extract's."""
    return reports.api_extract_reconciliation(fetch_license_records(spark, folder), clean_licenses(spark, folder))


def license_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each license id's statuses in change-date order, with the date the next began."""
    return reports.license_status_history(clean_licenses(spark, folder))


def owner_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """People whom several of an account's owner rows name in the latest day's extract."""
    return reports.owner_name_variants(cleaning.clean_owners(read_extract(spark, folder, NEXT_OWNER_EXTRACT)))


# People and places behind the licenses.


def common_owner_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts grouped by the people they have in common."""
    return people.common_owner_groups(clean_owners(spark, folder))


def licenses_after_revocation(spark: SparkSession, folder: str) -> DataFrame:
    """Later licenses of people who had one revoked under another account."""
    # Rows without an account tell of nobody; all their pairs would outnumber the others.
    merged = license_owners(spark, folder).where("account_number <> ''")
    return people.licenses_after_revocation(stored(merged, "license-owners"))


def similar_owner_names(spark: SparkSession, folder: str) -> DataFrame:
    """Owner names that differ by one typing error."""
    return people.similar_owner_names(clean_owners(spark, folder))


def licensed_accounts_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses and accounts in force on the first of each month, by community area."""
    return terms.licensed_accounts_by_month(clean_licenses(spark, folder))


def nearest_same_license(spark: SparkSession, folder: str, day: str = "2024-06-30") -> DataFrame:
    """The nearest competitor of each license in force on a day."""
    return terms.nearest_same_license(clean_licenses(spark, folder), day)


def recover_lost_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses without an account number that their other terms tell, with their owners."""
    recovered = recovery.recover_lost_licenses(read_licenses(spark, folder))
    return merging.license_owners(recovered, clean_owners(spark, folder))


# What changed between two days.


def license_owner_history(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Every row of the merge over two days, with the runs that held it."""
    target = base or new_location(spark, "history")
    history.add_merged_run(spark, target, 1, clean_licenses(spark, folder), clean_owners(spark, folder))
    owners, licenses = (read_extract(spark, folder, name) for name in (NEXT_OWNER_EXTRACT, NEXT_LICENSE_EXTRACT))
    history.add_merged_run(spark, target, 2, cleaning.clean_licenses(licenses), cleaning.clean_owners(owners))
    return history.read_merged_history(spark, target)


def snapshot_changes(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """What the next day's run adds to and drops from the current snapshot, before it replaces it."""
    target = base or new_location(spark, "published")
    snapshot.publish_snapshot_atomic(spark, read_owners(spark, folder), read_licenses(spark, folder), target)
    owners, licenses = (read_extract(spark, folder, name) for name in (NEXT_OWNER_EXTRACT, NEXT_LICENSE_EXTRACT))
    _, staged = snapshot.stage_snapshot(spark, owners, licenses, target)
    return snapshot.snapshot_changes(spark, snapshot.current_snapshot(spark, target), snapshot.locations(staged))


def update_licenses_from_api(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """The stored clean licenses after what the API has delivered since the day's extract."""
    target = base or new_location(spark, "current-licenses")
    keyed_table.create(clean_licenses(spark, folder), target, "id")
    delivered = api_updates.latest_license_records(read_extract(spark, folder, API_LICENSE_PAGES))
    keyed_table.update(delivered, target, required=LICENSES.required)
    return keyed_table.read(spark, target)


def api_license_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Each license record the API delivered, with the owners it had last delivered by then."""
    logs = {name: read_extract(spark, folder, name) for name in (API_PAGES, API_LICENSE_PAGES)}
    return api_updates.owners_at_delivery(logs, logs[API_PAGES])
