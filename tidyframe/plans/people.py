"""People behind the businesses: owner rows that name the same or nearly the same person.

Owners have no number of their own, only names. Letter case, white space around a name and
marks in the middle initial are ignored; accents and other marks are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyframe.functions.text import column
from tidyframe.operators.components import components
from tidyframe.plans.specs import LICENSES
from tidyframe.storage import stored

KEY = LICENSES.key
#: Parts of a person's name and the owner columns they come from.
NAMES = {
    "first_name": "owner_first_name",
    "middle_initial": "owner_middle_initial",
    "last_name": "owner_last_name",
    "suffix": "suffix",
}


def folded(part: str) -> Column:
    """A part of a name in lower case without outer white space (tabs and no-break spaces, too); '' for NULL."""
    value = F.coalesce(column(NAMES[part]), F.lit(""))
    value = F.regexp_replace(value, r"\p{P}", "") if part == "middle_initial" else value
    return F.lower(F.regexp_replace(value, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")).alias(part)


def known_people(df: DataFrame, *others: str) -> DataFrame:
    """The folded names and ``others`` of rows that name a person by first name, middle initial and last name.

    With less than that, a name is too common to tell people apart.
    """
    named = df.select(*map(folded, NAMES), *map(column, others))
    return named.where("first_name <> '' and middle_initial <> '' and last_name <> ''")


def common_owner_groups(owners: DataFrame, key: str = KEY) -> DataFrame:
    """Per account, the smallest account under common control with it, and how many there are.

    Accounts are linked if they name the same person, and grouped over any number of links.
    A person with very many accounts costs no pairs: each of these is linked to the smallest.
    Rows without an account ('' included) are left out.
    """
    owners = owners.where(column(key) != "")
    held = known_people(owners, key).distinct()
    smallest = held.groupBy(*NAMES).agg(F.min(column(key)).alias("b"))
    links = held.join(smallest, list(NAMES)).select(column(key).alias("a"), "b")
    # Both follow-up queries read the groups: they are stored once.
    grouped = (
        owners.select(key).distinct()
        .join(components(links).withColumnRenamed("node", key), key, "left")
        .select(key, F.coalesce("component", column(key)).alias("group_account"))
    )
    grouped = stored(grouped, "owner-groups")
    sizes = grouped.groupBy("group_account").agg(F.count("*").alias("accounts"))
    return grouped.join(sizes, "group_account").select(key, "group_account", "accounts")


def licenses_after_revocation(merged: DataFrame, key: str = KEY, revoked: str = "REV") -> DataFrame:
    """Licenses of people who had lost one under another account before.

    ``merged`` holds each license with its owners. One row per person, account, license and
    start of a term, with the last revocation of one of the person's licenses under a
    different account before that start.

    The last revocation before a day may belong to the account itself. Each revocation
    therefore carries the last one before it that belongs to a different account, and one
    pass over a person's days, in order, finds the answer. Licenses that start on one day
    under one account share it, so a person with very many licenses still has few days.
    """
    start, changed = "license_term_start_date", "license_status_change_date"
    rows = known_people(merged.where(column(key) != ""), key, "license_id", start, "license_status", changed)
    rows = rows.withColumnRenamed(key, "account")
    person = Window.partitionBy(*NAMES)

    lost = rows.where((F.col("license_status") == revoked) & F.col(changed).isNotNull())
    lost = lost.select(*NAMES, "account", F.col(changed).alias("day")).distinct()
    # Of revocations on one day, the one with the smallest account comes last.
    in_order = person.orderBy("day", F.desc("account"))
    own = F.struct("day", "account")
    other = F.when(F.lag("account").over(in_order) != F.col("account"), F.lag(own).over(in_order))
    lost = lost.withColumn("other", F.last(other, ignorenulls=True).over(in_order)).withColumn("own", own)

    days = rows.where(F.col(start).isNotNull()).select(*NAMES, "account", F.col(start).alias("day")).distinct()
    # On one day, starts come first: a revocation only counts for later ones.
    events = days.withColumn("lost", F.lit(None).cast(f"struct<own:{_type(lost, 'own')},other:{_type(lost, 'own')}>"))
    events = events.withColumn("kind", F.lit(0)).union(
        lost.select(*NAMES, "account", "day", F.struct("own", "other").alias("lost"), F.lit(1).alias("kind"))
    )
    so_far = person.orderBy("day", "kind", F.desc("account")).rowsBetween(Window.unboundedPreceding, 0)
    last = events.withColumn("last", F.last("lost", ignorenulls=True).over(so_far)).where("kind = 0")
    before = F.when(F.col("last.own.account") != F.col("account"), F.col("last.own")).otherwise(F.col("last.other"))
    found = last.select(*NAMES, "account", F.col("day").alias(start), before.alias("before")).where("before is not null")

    licenses = rows.select(*NAMES, "account", "license_id", start).distinct()
    return licenses.join(found, [*NAMES, "account", start]).select(
        *NAMES,
        F.col("account").alias(key),
        "license_id",
        start,
        F.col("before.account").alias("revoked_account"),
        F.col("before.day").alias("revoked_on"),
    )


def _type(df: DataFrame, name: str) -> str:
    return df.schema[name].dataType.simpleString()


def similar_owner_names(owners: DataFrame, key: str = KEY) -> DataFrame:
    """Pairs of names that one typing error turns into each other, with the accounts that use them.

    An error is a character inserted, left out or replaced, or two neighbours swapped. Two
    such names agree once a single character, or none, is left out of each. So names meet by
    hashes of these shortened forms, and only those that meet are compared.
    """
    name = F.concat_ws(" ", folded("first_name"), folded("last_name"))
    named = owners.where((column(key) != "") & (folded("first_name") != "") & (folded("last_name") != ""))
    held = stored(named.select(name.alias("name"), column(key).alias("account")).distinct(), "owner-names")

    def without(text: Column, at: Column, skipped: int = 1) -> Column:
        return F.concat(F.left(text, at - 1), text.substr(at + skipped, F.length(text)))

    text = F.col("name")
    shortened = F.transform(F.sequence(F.lit(1), F.length(text)), lambda at: F.xxhash64(without(text, at)))
    forms = held.select("name").distinct().select("name", F.explode(F.array_distinct(F.concat(F.array(F.xxhash64(text)), shortened))).alias("form"))
    one, other = (forms.select("form", text.alias(c)) for c in ("name", "similar_name"))
    pairs = one.join(other, "form").where("name < similar_name").select("name", "similar_name").distinct()

    a, b = F.col("name"), F.col("similar_name")
    swapped = F.exists(
        F.sequence(F.lit(1), F.length(a) - 1),
        lambda at: F.concat(F.left(a, at - 1), a.substr(at + 1, F.lit(1)), a.substr(at, F.lit(1)), a.substr(at + 2, F.length(a))) == b,
    )
    pairs = stored(pairs.where((F.levenshtein(a, b) == 1) | ((F.length(a) == F.length(b)) & swapped)), "similar-names")

    # Each pair with the accounts of either name: in both lists, an account comes twice.
    sides = [pairs.join(held.withColumnRenamed("name", c), c).select("name", "similar_name", "account", F.lit(c == "name").alias("first")) for c in ("name", "similar_name")]
    per_account = sides[0].union(sides[1]).groupBy("name", "similar_name", "account").agg(F.max("first").alias("first"), F.min("first").alias("only"))
    return per_account.groupBy("name", "similar_name").agg(
        F.count_if("first").alias("accounts"),
        F.count_if(~F.col("only")).alias("similar_accounts"),
        F.count_if(F.col("first") & ~F.col("only")).alias("shared_accounts"),
    )
