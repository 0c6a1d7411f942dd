"""Reports over the clean tables and the merge: match rates, fan-out, hot
accounts, name counts, conflicts, cleaning losses and data-quality profiles.

The merge multiplies each license row by the owners of its account, so reports
about it aggregate each side by account first and combine the small per-account
results, instead of materializing the fan-out. A hot account then costs one
partial-aggregate row per task, not a skewed shuffle partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyframe.functions.parsing import parse_date, parse_double, parse_int
from tidyframe.functions.text import column
from tidyframe.operators.columns import header_collisions, normalize_column_names, trim_strings
from tidyframe.plans.cleaning import named_owners, typed_licenses
from tidyframe.plans.people import NAMES, folded
from tidyframe.plans.specs import LICENSES, TableSpec

KEY = LICENSES.key
#: Tasks among which the licenses of one account are dealt to look for its owners.
SHARES = 4


def _count_by_key(df: DataFrame, name: str, key: str = KEY) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def merged_fanout_by_account(licenses: DataFrame, owners: DataFrame, key: str = KEY) -> DataFrame:
    """Per license account: its license rows, owner rows and the merged rows they yield."""
    lic = _count_by_key(licenses, "license_rows", key)
    own = _count_by_key(owners.where(column(key).isNotNull()), "owner_rows", key)
    owner_rows = F.coalesce(F.col("owner_rows"), F.lit(0)).cast("bigint")
    return lic.join(own, key, "left").select(
        key,
        "license_rows",
        owner_rows.alias("owner_rows"),
        (F.col("license_rows") * F.greatest(F.lit(1), owner_rows)).alias("merged_rows"),
    )


def top_accounts_by_fanout(fanout: DataFrame, n: int = 20, key: str = KEY) -> DataFrame:
    """The ``n`` accounts with the most merged rows; ties broken by account number.

    ``orderBy(...).limit(n)`` plans as a per-task top-n followed by a merge of
    those few rows, so only ``n`` rows per task are moved; the rank window then
    runs over at most ``n`` rows.
    """
    order = [F.col("merged_rows").desc(), F.col(key).asc()]
    top = fanout.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        key,
        "license_rows",
        "owner_rows",
        "merged_rows",
    )


def license_owner_match_summary(
    licenses: DataFrame, owners: DataFrame, key: str = KEY, license_id: str = "license_id"
) -> DataFrame:
    """One row of match counts between license rows and owner rows.

    Built from per-account counts joined full-outer, so the merge itself is never
    materialized; distinct license ids come from a scalar subquery.
    """
    lic = _count_by_key(licenses, "license_rows", key)
    own = _count_by_key(owners, "owner_rows", key)
    both = lic.join(own, key, "full_outer")
    lrows = F.coalesce(F.col("license_rows"), F.lit(0))
    orows = F.coalesce(F.col("owner_rows"), F.lit(0))
    distinct_ids = licenses.agg(F.count_distinct(column(license_id))).scalar()
    summed = both.agg(
        F.sum(lrows).alias("license_rows"),
        F.sum(lrows * F.greatest(F.lit(1), orows)).alias("merged_rows"),
        F.sum(F.when(orows > 0, lrows).otherwise(0)).alias("matched_license_rows"),
        F.sum(F.when(orows == 0, lrows).otherwise(0)).alias("unmatched_license_rows"),
        F.sum(orows).alias("owner_rows"),
        F.sum(F.when(lrows == 0, orows).otherwise(0)).alias("unmatched_owner_rows"),
    ).withColumn("license_ids", distinct_ids)
    return summed.select(
        F.coalesce(F.col("license_rows"), F.lit(0)).cast("bigint").alias("license_rows"),
        F.col("license_ids"),
        F.coalesce(F.col("merged_rows"), F.lit(0)).cast("bigint").alias("merged_rows"),
        # Every license row survives a left join, so the merge holds the same ids.
        F.col("license_ids").alias("merged_license_ids"),
        F.coalesce(F.col("matched_license_rows"), F.lit(0)).cast("bigint").alias("matched_license_rows"),
        F.coalesce(F.col("unmatched_license_rows"), F.lit(0)).cast("bigint").alias("unmatched_license_rows"),
        F.coalesce(F.col("owner_rows"), F.lit(0)).cast("bigint").alias("owner_rows"),
        F.coalesce(F.col("unmatched_owner_rows"), F.lit(0)).cast("bigint").alias("unmatched_owner_rows"),
    )


def licenses_per_owner_name(
    licenses: DataFrame, owners: DataFrame, key: str = KEY, name: str = "full_name"
) -> DataFrame:
    """Per owner display name: distinct license ids and accounts it appears on in the merge.

    Pairing every name with every license id of its accounts would repeat a hot
    account's ids once per owner name. Instead the ids are split exactly: an id
    held by one account only is counted through that account's total, so names
    meet per-account counts, not ids; only ids held by several accounts (rare)
    are paired with names to be counted once each.
    """
    names = (
        owners.where(column(key).isNotNull() & column(name).isNotNull() & (column(name) != ""))
        .select(key, name)
        .distinct()
    )
    ids = licenses.select(key, "license_id").distinct()
    holders = ids.groupBy("license_id").agg(F.count(F.lit(1)).alias("holders"), F.min(key).alias(key))
    per_account = holders.where(F.col("holders") == 1).groupBy(key).agg(F.count(F.lit(1)).alias("single_ids"))
    shared = ids.join(holders.where(F.col("holders") > 1).select("license_id"), "license_id", "left_semi")
    matched = names.join(licenses.select(key).distinct(), key, "left_semi")
    from_single = (
        matched.join(per_account, key, "left")
        .groupBy(name)
        .agg(
            F.coalesce(F.sum("single_ids"), F.lit(0)).alias("single_ids"),
            F.count(F.lit(1)).alias("accounts"),
        )
    )
    from_shared = (
        matched.join(shared, key).select(name, "license_id").distinct().groupBy(name)
        .agg(F.count(F.lit(1)).alias("shared_ids"))
    )
    return from_single.join(from_shared, name, "left").select(
        name,
        (F.col("single_ids") + F.coalesce(F.col("shared_ids"), F.lit(0))).cast("bigint").alias("licenses"),
        F.col("accounts").cast("bigint"),
    )


def approx_distinct_licenses(merged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct license ids and accounts.

    The sketch ignores repeats, so the fan-out does not inflate the estimate, and
    its partial sketches are merged after a fixed-size shuffle.
    """
    return merged.agg(
        F.approx_count_distinct("license_id", rsd).cast("double").alias("est_license_ids"),
        F.approx_count_distinct(KEY, rsd).cast("double").alias("est_accounts"),
    )


def heavy_accounts(licenses: DataFrame, share: float = 0.01, key: str = KEY) -> DataFrame:
    """Accounts holding at least ``share`` of the license rows, with their row counts.

    Counts are exact: the per-account count is a partial aggregate, so the
    shuffle carries one row per account per task however hot an account is, and
    the total comes from the same counts through a scalar subquery.
    """
    counts = _count_by_key(licenses, "rows", key)
    total = counts.agg(F.sum("rows")).scalar()
    return counts.where(F.col("rows") >= F.lit(share) * total).select(
        key, F.col("rows").cast("double").alias("est_rows")
    )


def conflicting_license_ids(licenses: DataFrame) -> DataFrame:
    """License ids still on two or more clean rows, with their distinct record ids."""
    return (
        licenses.groupBy("license_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("ids"))
        .where(F.col("rows") >= 2)
    )


def ownerless_licenses(licenses: DataFrame, owners: DataFrame, key: str = KEY) -> DataFrame:
    """Clean license rows whose account has no owner row.

    An account's licenses are dealt to ``SHARES`` tasks by their record id, and each task gets
    the account of the owners, so that one with very many licenses isn't read by a single task.
    """
    shares = F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)))
    owned = owners.select(key).distinct().withColumn("__share", shares)
    dealt = licenses.withColumn("__share", F.pmod(F.xxhash64("id"), F.lit(SHARES)).cast("int"))
    return dealt.join(owned, [key, "__share"], "left_anti").select(*map(column, licenses.columns))


def owners_without_licenses(owners: DataFrame, licenses: DataFrame, key: str = KEY) -> DataFrame:
    """Clean owner rows whose account is NULL or holds no clean license row."""
    return owners.join(licenses.select(key).distinct(), key, "left_anti").select(*owners.columns)


def _distinct_rows(df: DataFrame, where: Column | None = None) -> Column:
    """The number of distinct whole rows (NULL equal to NULL), optionally among rows matching ``where``.

    A struct of all columns is never NULL, so no row is skipped for holding NULLs.
    """
    row = F.struct(*[column(c) for c in df.columns])
    return F.count_distinct(row if where is None else F.when(where, row))


def _stages(dataset: str, counts: DataFrame, stages: list[str]) -> DataFrame:
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(dataset).alias("dataset"), F.lit(s).alias("stage"), F.col(s).cast("bigint").alias("rows"))
                    for s in stages
                ]
            )
        )
    )


def cleaning_loss_report(raw_owners: DataFrame, raw_licenses: DataFrame, spec: TableSpec = LICENSES) -> DataFrame:
    """Rows per extract at each cleaning stage: raw, keyed (licenses only) and clean.

    Each extract is scanned and cleaned once: one aggregate counts its rows, its
    keyed rows and its distinct cleaned rows, which are exactly the rows the
    recipe's deduplication keeps.
    """
    owners = named_owners(raw_owners)
    owner_counts = owners.agg(F.count(F.lit(1)).alias("raw"), _distinct_rows(owners).alias("clean"))
    typed = typed_licenses(raw_licenses, spec)
    keyed = reduce(lambda a, b: a & b, [column(k).isNotNull() for k in spec.required])
    license_counts = typed.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(keyed).alias("keyed"),
        _distinct_rows(typed, keyed).alias("clean"),
    )
    return _stages("owners", owner_counts, ["raw", "clean"]).unionByName(
        _stages("licenses", license_counts, ["raw", "keyed", "clean"])
    )


def unparseable_values(trimmed: DataFrame, spec: TableSpec = LICENSES) -> DataFrame:
    """Per typed column: present values (not NULL, not '') and those typing turned into NULL."""
    parsers = {"date": lambda c: parse_date(c, spec.date_format), "int": parse_int, "double": parse_double}
    columns = [(c, t) for c, t in spec.typed.items() if c in trimmed.columns]
    aggs = []
    for i, (name, kind) in enumerate(columns):
        value = column(name)
        present = value.isNotNull() & (value != "")
        aggs.append(F.count_if(present).alias(f"present_{i}"))
        aggs.append(F.count_if(present & parsers[kind](value).isNull()).alias(f"bad_{i}"))
    counts = trimmed.agg(*aggs)
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("column_name"),
                        F.lit(kind).alias("target_type"),
                        F.col(f"present_{i}").cast("bigint").alias("present"),
                        F.col(f"bad_{i}").cast("bigint").alias("unparseable"),
                    )
                    for i, (name, kind) in enumerate(columns)
                ]
            )
        )
    )


def null_profile(datasets: dict[str, DataFrame]) -> DataFrame:
    """Per dataset and column: the row count and how many values are NULL ('' and NaN are not).

    One aggregate per dataset computes every column's count in a single scan.
    """
    parts = []
    for dataset, df in datasets.items():
        aggs = [F.count(F.lit(1)).alias("rows")] + [
            F.count_if(column(c).isNull()).alias(f"nulls_{i}") for i, c in enumerate(df.columns)
        ]
        parts.append(
            df.agg(*aggs).select(
                F.inline(
                    F.array(
                        *[
                            F.struct(
                                F.lit(dataset).alias("dataset"),
                                F.lit(c).alias("column_name"),
                                F.col("rows").cast("bigint").alias("rows"),
                                F.col(f"nulls_{i}").cast("bigint").alias("nulls"),
                            )
                            for i, c in enumerate(df.columns)
                        ]
                    )
                )
            )
        )
    return reduce(DataFrame.unionByName, parts)


def header_collision_report(spark: SparkSession, datasets: dict[str, DataFrame]) -> DataFrame:
    """Per dataset, cleaned column names that two or more raw headers map to.

    Works on schemas only; no data is scanned.
    """
    rows = [
        (dataset, name, headers)
        for dataset, df in datasets.items()
        for name, headers in sorted(header_collisions(df.columns).items())
    ]
    return spark.createDataFrame(rows, "dataset string, column_name string, headers array<string>")


def rejected_license_rows(raw: DataFrame, spec: TableSpec = LICENSES) -> DataFrame:
    """License rows the key filter drops, with the trimmed key texts and the reason."""
    trimmed = raw.transform(trim_strings).transform(normalize_column_names)
    account, license_text = column(spec.key), column("license_id")
    no_account = account.isNull()
    bad_id = parse_int(license_text).isNull()
    return trimmed.where(no_account | bad_id).select(
        "id",
        spec.key,
        license_text.alias("license_text"),
        F.concat_ws(
            ",",
            F.when(no_account, F.lit("no_account")),
            F.when(bad_id, F.lit("bad_license_id")),
        ).alias("reason"),
    )


def latest_license_status(licenses: DataFrame, order_by: str = "license_status_change_date") -> DataFrame:
    """One row per license id: its row with the latest status change.

    A license re-sent with a new status leaves several clean rows under one id;
    this keeps the one whose ``order_by`` date is latest (NULL dates lose), with
    the remaining columns breaking ties so the choice is deterministic. The
    maximum of a struct is a partial aggregate, so only one row per license id
    and task crosses the shuffle.
    """
    others = [c for c in licenses.columns if c not in ("license_id", order_by)]
    best = F.max(F.struct(column(order_by).alias("__order"), *[column(c) for c in others])).alias("best")
    latest = licenses.groupBy("license_id").agg(best)
    picked = {c: F.col(f"best.`{c}`") for c in others}
    picked[order_by] = F.col("best.__order")
    picked["license_id"] = F.col("license_id")
    return latest.select(*[picked[c].alias(c) for c in licenses.columns])


def api_extract_reconciliation(api_license_ids: DataFrame, licenses: DataFrame) -> DataFrame:
    """Compare the license ids the API delivered with those of the clean extract.

    ``api_license_ids`` holds a text ``license_id`` column; it is typed with the
    extract's int rule before comparing. One row: distinct ids on each side, in
    both, and on one side only. Both sides are reduced to distinct ids (partial
    aggregates) before the full outer join.
    """
    api = api_license_ids.select(parse_int(F.col("license_id")).alias("license_id")).where(
        F.col("license_id").isNotNull()
    ).distinct().withColumn("in_api", F.lit(True))
    extract = licenses.select("license_id").distinct().withColumn("in_extract", F.lit(True))
    both = api.join(extract, "license_id", "full_outer")
    in_api, in_extract = F.col("in_api").isNotNull(), F.col("in_extract").isNotNull()
    return both.agg(
        F.count_if(in_api).cast("bigint").alias("api_license_ids"),
        F.count_if(in_extract).cast("bigint").alias("extract_license_ids"),
        F.count_if(in_api & in_extract).cast("bigint").alias("in_both"),
        F.count_if(in_api & ~in_extract).cast("bigint").alias("only_in_api"),
        F.count_if(~in_api & in_extract).cast("bigint").alias("only_in_extract"),
    )


def license_status_history(licenses: DataFrame, changed: str = "license_status_change_date") -> DataFrame:
    """Per license id, each status it held in change-date order, with the date the next began.

    Rows are first reduced to distinct (license id, status, change date), so a
    license's window is small however many copies or re-sent rows the extract
    carried. A status sent again with a later date goes on; it does not begin
    anew. A NULL change date sorts first.
    """
    steps = licenses.select("license_id", "license_status", changed).where(
        F.col("license_status").isNotNull()
    ).distinct()
    order = Window.partitionBy("license_id").orderBy(F.col(changed).asc_nulls_first(), F.col("license_status"))
    before = F.lag("license_status").over(order)
    begun = steps.withColumn("before", before).where(~F.col("before").eqNullSafe(F.col("license_status")))
    return begun.select(
        "license_id",
        F.row_number().over(order).alias("seq"),
        "license_status",
        F.col(changed).alias("status_changed"),
        F.lead(changed).over(order).alias("next_change"),
    )


def owner_name_variants(owners: DataFrame, key: str = "account_number") -> DataFrame:
    """Per account, the people whom two or more of its owner rows name once spelling is ignored.

    Letter case, white space around a name (tabs and no-break spaces, too) and marks in
    the middle initial don't count; accents and other marks do. ``owner_rows`` counts a
    person's rows and ``spellings`` the different ways they are written. Rows without a
    first and last name name no person, rows without an account belong to none.
    """
    people = owners.where(column(key).isNotNull()).select(
        column(key), *map(folded, NAMES), F.struct(*[column(c) for c in NAMES.values()]).alias("spelling")
    )
    return (
        people.where("first_name <> '' or last_name <> ''")
        .groupBy(key, *NAMES, "spelling")
        .agg(F.count("*").alias("n"))
        .groupBy(key, *NAMES)
        .agg(F.sum("n").alias("owner_rows"), F.count("*").alias("spellings"))
        .where("owner_rows >= 2")
    )
