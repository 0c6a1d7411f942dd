"""Left outer equi-joins on one key, and the merge that fills shared columns."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyframe.functions.text import column


#: A key with more rows than MANY on the repeated side is dealt out, a share for every PER_SHARE of them.
MANY, PER_SHARE = 64, 8
#: About as many pairs of such keys as one task should make.
PAIRS_PER_TASK = 500_000
_SHARE, _SHARES = "__share", "__shares"


def pairing_tasks(left: DataFrame, right: DataFrame, key: str) -> int:
    """How many tasks the pairs of keys with many right rows need, for :func:`left_join_on_key`.

    These pairs can grow with the square of the tables, so a number of tasks that suits the
    tables' size does not suit them. Counts the keys of both tables at once: pass stored ones.
    """
    many = right.where(column(key).isNotNull()).groupBy(column(key)).agg(F.count("*").alias("__theirs")).where(F.col("__theirs") > MANY)
    own = left.join(F.broadcast(many), key).agg(F.sum(F.col("__theirs").cast("double")).alias("pairs"))
    return max(_shuffle_partitions(left), ceil((own.first()["pairs"] or 0) / PAIRS_PER_TASK))


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _with_shares(dealt: DataFrame, repeated: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Both sides with the number of shares that the rows of their key are dealt into, NULL for most keys.

    Only keys with more than ``MANY`` rows are broadcast.
    """
    many = repeated.where(column(key).isNotNull()).groupBy(column(key)).agg(F.count("*").alias(_SHARES)).where(F.col(_SHARES) > MANY)
    many = F.broadcast(many.withColumn(_SHARES, F.ceil(F.col(_SHARES) / PER_SHARE)))
    return dealt.join(many, key, "left"), repeated.join(many, key, "left")


def _in_shares(dealt: DataFrame, repeated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides with a share number to join on as well, so that no task makes all pairs of one key.

    The rows of a key with shares are dealt into them by their content on one side, and
    repeated for every share on the other. All other rows are in share 0.
    """
    content = F.xxhash64(*[column(c) for c in dealt.columns if c != _SHARES])
    share = F.when(F.col(_SHARES).isNull(), F.lit(0)).otherwise(F.pmod(content, F.col(_SHARES)))
    each = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(F.col(_SHARES), F.lit(1)) - 1))
    return dealt.withColumn(_SHARE, share.cast("long")).drop(_SHARES), repeated.withColumn(_SHARE, each).drop(_SHARES)


def _join_apart(left: DataFrame, right: DataFrame, key: str, how: str, deal_right: bool, tasks: int | None) -> DataFrame:
    """Join keys with many rows on the repeated side apart from all others.

    Adaptive execution sizes tasks by the bytes that they read, not by the pairs that come of
    them, and would put most pairs of such keys into few tasks. So their shares are spread over
    a fixed number of partitions, which it leaves alone; all other keys are left to it.
    """
    dealt, repeated = _with_shares(*((right, left) if deal_right else (left, right)), key)

    def in_order(dealt: DataFrame, repeated: DataFrame) -> tuple[DataFrame, DataFrame]:
        return (repeated, dealt) if deal_right else (dealt, repeated)

    few, others = in_order(*[df.where(F.col(_SHARES).isNull()).drop(_SHARES) for df in (dealt, repeated)])
    dealt, repeated = _in_shares(*[df.where(F.col(_SHARES).isNotNull()) for df in (dealt, repeated)])
    many, their = in_order(dealt.repartition(tasks or _shuffle_partitions(left), column(key), F.col(_SHARE)), repeated)
    # Without the hint, a small dealt side would be sent to the few tasks that read the repeated one.
    return few.join(others, key, how).union(many.hint("merge").join(their, [key, _SHARE]).drop(_SHARE))


def left_join_on_key(
    left: DataFrame, right: DataFrame, key: str, split_right: bool = False, tasks: int | None = None
) -> DataFrame:
    """Every left row paired with each right row of an equal key, or kept alone.

    The key appears once, then the left's other columns, then the right's. NULL
    keys match nothing; '' matches ''. Nothing is deduplicated, so a key with m
    left and n right rows yields m * max(1, n) rows.

    The pairs of a key with many rows on both sides are made by many tasks: the left
    side's rows are dealt out, and the right side's repeated. They are as many as there are
    shuffle partitions, or ``tasks``, which :func:`pairing_tasks` finds for stored tables. When the right side is
    the larger one, pass ``split_right=True``, and it is the one dealt out. The join
    then runs as an inner join, plus the left rows whose key the right lacks (an anti
    join against the right's distinct keys, one row per key). That reads the left side
    twice. Streams always use the outer join.
    """
    if left.isStreaming:
        dealt, repeated = _in_shares(*_with_shares(left, right, key))
        return dealt.join(repeated, on=[key, _SHARE], how="left").drop(_SHARE)
    if not split_right:
        return _join_apart(left, right, key, "left", deal_right=False, tasks=tasks)
    matched = _join_apart(left, right, key, "inner", deal_right=True, tasks=tasks)
    unmatched = left.join(right.select(key).distinct(), on=key, how="left_anti")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields if f.name != key]
    return matched.unionByName(unmatched.select(*[column(c) for c in unmatched.columns], *missing))


def coalescing_merge(
    left: DataFrame, right: DataFrame, key: str, split_right: bool = False, tasks: int | None = None
) -> DataFrame:
    """Left join on ``key`` that fills each shared column from the right where the left is NULL.

    Output columns: the key, the shared columns in the left's order (left value,
    else right value; '' is a value and is kept), the left-only columns, then the
    right-only columns. ``split_right`` and ``tasks`` are as for :func:`left_join_on_key`.
    """
    shared = [name for name in left.columns if name in right.columns and name != key]
    left_only = [name for name in left.columns if name not in right.columns]
    right_only = [name for name in right.columns if name not in left.columns]
    hidden = {name: f"__right_{name}" for name in shared}
    renamed = right.select(
        column(key), *[column(n).alias(hidden[n]) for n in shared], *[column(n) for n in right_only]
    )
    return left_join_on_key(left, renamed, key, split_right, tasks).select(
        column(key),
        *[F.coalesce(column(n), column(hidden[n])).alias(n) for n in shared],
        *[column(n) for n in left_only],
        *[column(n) for n in right_only],
    )
