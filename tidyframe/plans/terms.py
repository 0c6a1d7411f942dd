"""Reports on license terms: the days from a license's start to its expiration, both included."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyframe.plans.specs import LICENSES
from tidyframe.storage import stored

KEY = LICENSES.key
START, END = "license_term_start_date", "license_term_expiration_date"
#: Mean radius of the earth in metres.
EARTH_RADIUS = 6_371_008.8
#: What makes two licenses compete for one place.
SPOT = ["kind", "lat", "lon"]
#: How far places look for a rival, one after the other, as shares of the whole distance.
SEARCH_SHARES = (1 / 16, 1 / 4, 1)


def licensed_accounts_by_month(licenses: DataFrame, key: str = KEY, area: str = "community_area") -> DataFrame:
    """Per month and area, the licenses and accounts with a term that covers the month's first day.

    Terms that overlap or follow each other are first united per license and per account, so
    that each counts once a month. What is left are two events, a begin and an end, however
    long a term lasts; the numbers are running sums over an area's events. Terms enter as
    whole months, so a hot account has few different ones. Rows without both dates, or that
    expire before they start, have no term. A NULL area is an area of its own.
    """

    def month(day: str) -> Column:
        return F.year(day) * 12 + F.month(day) - 1

    first = month(START) + F.when(F.dayofmonth(START) > 1, 1).otherwise(0)
    held = F.explode(
        F.array(
            F.struct(F.lit(True).alias("license"), F.col("license_id").cast("string").alias("holder")),
            F.struct(F.lit(False).alias("license"), F.col(key).alias("holder")),
        )
    )
    terms = licenses.select(F.col(area).alias("area"), first.alias("first"), month(END).alias("last"), held.alias("held"))
    terms = terms.where("first <= last").select("area", "held.*", "first", "last").distinct()

    holder = Window.partitionBy("area", "license", "holder").orderBy("first", "last")
    earlier = F.max("last").over(holder.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("first") <= earlier + 1, 0).otherwise(1)
    stretches = (
        terms.withColumn("begins", begins)
        .withColumn("stretch", F.sum("begins").over(holder))
        .groupBy("area", "license", "holder", "stretch")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    event = F.explode(F.array(F.struct(F.col("first").alias("at"), F.lit(1).alias("n")), F.struct((F.col("last") + 1).alias("at"), F.lit(-1).alias("n"))))
    changes = (
        stretches.select("area", "license", event.alias("event"))
        .groupBy("area", "event.at")
        .agg(*[F.sum(F.when(F.col("license") == is_license, F.col("event.n")).otherwise(0)).alias(name) for name, is_license in (("licenses", True), ("accounts", False))])
    )
    in_order = Window.partitionBy("area").orderBy("at")
    numbers = changes.select(
        "area", "at", *[F.sum(name).over(in_order).alias(name) for name in ("licenses", "accounts")], F.lead("at").over(in_order).alias("next")
    )
    months = numbers.where("licenses > 0").withColumn("at", F.explode(F.sequence("at", F.col("next") - 1)))
    day = F.make_date(F.floor(F.col("at") / 12).cast("int"), F.col("at") % 12 + 1, F.lit(1))
    return months.select(day.alias("month"), F.col("area").alias(area), "licenses", "accounts")


def distance_m(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Metres between two places along the surface of a sphere (haversine formula)."""
    a, b = F.radians(latitude), F.radians(other_latitude)
    across = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(other_longitude - longitude) / 2), 2)
    return 2 * EARTH_RADIUS * F.asin(F.least(F.lit(1.0), F.sqrt(across)))


def _contenders(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Of each group, the up to five rows among which everyone finds the least one that isn't their own.

    Own are rows with one's account and rows with one's license. Each of the two may rule out
    the least row, and then the least of what remains; so what is kept are the least row, those
    next without its account or license, and those next without the second one's. However
    large a group is, only partial aggregates of it move.
    """
    row = F.struct(*order, "account")

    def next_best(held: DataFrame, **skipped: Column) -> DataFrame:
        """Adds the least row that fulfils each condition."""
        found = held.groupBy(*group).agg(*[F.min(F.when(condition, row)).alias(name) for name, condition in skipped.items()])
        return held.join(found, group)

    def differs(part: str, found: str) -> Column:
        return F.col(part) != F.col(f"{found}.{part}")

    held = next_best(rows.select(*group, *order, "account"), least=F.lit(True))
    held = next_best(held, other_account=differs("account", "least"), other_license=differs("license_id", "least"))
    third = differs("account", "least") & differs("license_id", "other_account")
    fourth = differs("license_id", "least") & differs("account", "other_license")
    names = ["least", "other_account", "other_license"]
    last = held.groupBy(*group).agg(
        *[F.first(name).alias(name) for name in names], F.min(F.when(third, row)).alias("third"), F.min(F.when(fourth, row)).alias("fourth")
    )
    kept = F.explode(F.array_compact(F.array_distinct(F.array(*names, "third", "fourth"))))
    return last.select(*group, kept.alias("kept")).select(*group, "kept.*")


def _rivals_within(places: DataFrame, offered: DataFrame, within_m: float) -> DataFrame:
    """Each of ``places`` with its nearest rival of ``offered`` at most ``within_m`` away; others are left out.

    Places are dealt into cells at least ``within_m`` high and wide, so two near places lie in
    the same cell or in neighbouring ones, also across the date line, and meet only there.
    """
    # Rounding must not put near places two cells apart.
    height = math.degrees(within_m / EARTH_RADIUS) * 1.001

    def cells(row: Column) -> Column:
        """How many cells a row has around the earth, wide enough where it or a row beside it is narrowest.

        Near a pole, places may differ in longitude by more than their distance suggests, at
        most by half pi times as much.
        """
        edge = F.greatest(F.abs((row - 1) * height - 90), F.abs((row + 2) * height - 90))
        around = F.floor(360 * F.cos(F.radians(F.least(edge, F.lit(90.0)))) / (height * math.pi / 2))
        return F.greatest(F.lit(1), around).cast("long")

    def cell(row: Column) -> Column:
        return F.least(F.floor((F.col("lon") + 180) / 360 * cells(row)), cells(row) - 1)

    row = F.col("row")
    offered = offered.withColumn("row", F.floor((F.col("lat") + 90) / height)).withColumn("cell", cell(row))
    around = F.array_distinct(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda d: F.pmod(cell(row) + d, cells(row))))
    asking = places.select(*SPOT).distinct().withColumn("row", F.floor((F.col("lat") + 90) / height))
    asking = asking.withColumn("row", F.explode(F.sequence(row - 1, row + 1))).withColumn("cell", F.explode(around))
    asking = asking.select("kind", "row", "cell", F.col("lat").alias("own_lat"), F.col("lon").alias("own_lon"))

    apart = distance_m(F.col("own_lat"), F.col("own_lon"), F.col("lat"), F.col("lon"))
    near = asking.join(offered, ["kind", "row", "cell"]).withColumn("distance_m", apart).where(F.col("distance_m") <= within_m)
    near = near.select("kind", F.col("own_lat").alias("lat"), F.col("own_lon").alias("lon"), "distance_m", "license_id", "account")
    near = _contenders(stored(near, "near-licenses"), SPOT, ["distance_m", "license_id"])

    other = near.select(*SPOT, "distance_m", F.col("license_id").alias("nearest_license_id"), F.col("account").alias("nearest_account"))
    rivals = places.join(other, SPOT).where("account <> nearest_account and license_id <> nearest_license_id")
    return rivals.groupBy(*places.columns).agg(F.min(F.struct("distance_m", "nearest_license_id")).alias("nearest"))


def nearest_same_license(licenses: DataFrame, day: str, within_m: float = 1000.0, key: str = KEY) -> DataFrame:
    """Per license in force on ``day``, the nearest one of the same kind and another account.

    Each place first looks for a rival close by, and only those that find none look four times
    as far, up to ``within_m``. So a place meets a few others, however many lie within
    ``within_m`` of it. Each place brings a few licenses at most, so a crowded address costs no
    more than another. Licenses without a kind, a real place or such a neighbour are left out.
    Of equally near ones, the smallest license counts.
    """
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    in_force = (F.col(START) <= F.lit(day).cast("date")) & (F.col(END) >= F.lit(day).cast("date"))
    places = licenses.where(in_force & valid & F.col("license_code").isNotNull()).select(
        F.col("license_code").alias("kind"),
        F.col(key).alias("account"),
        "license_id",
        # 0.0 is added so that -0.0 and 0.0 are one place.
        (F.col("latitude") + 0.0).alias("lat"),
        (F.col("longitude") + 0.0).alias("lon"),
    )
    places = stored(places.distinct(), "license-places")
    offered = stored(_contenders(places, SPOT, ["license_id"]), "offered-licenses")

    found = []
    for share in SEARCH_SHARES:
        if found:
            places = places.join(found[-1], places.columns, "left_anti")
        found.append(stored(_rivals_within(places, offered, within_m * share), "nearest-licenses"))
    nearest = reduce(DataFrame.union, found).groupBy("license_id").agg(F.min("nearest").alias("nearest"))
    return nearest.select("license_id", "nearest.nearest_license_id", "nearest.distance_m")
