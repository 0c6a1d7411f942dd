"""The license-owner merge: who owns each license."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidyframe.operators.joins import coalescing_merge, left_join_on_key
from tidyframe.plans.specs import LICENSES

KEY = LICENSES.key


def license_owners(
    licenses: DataFrame, owners: DataFrame, key: str = KEY, split_right: bool = False, tasks: int | None = None
) -> DataFrame:
    """Every clean license row joined to each owner row of its account.

    Shared columns (``legal_name``) take the license's value, or the owner's when
    the license's is NULL. A license without owners keeps one row with NULL
    owner columns. The result fans out and is not deduplicated. ``split_right`` and
    ``tasks`` are as for :func:`~tidyframe.operators.joins.left_join_on_key`.
    """
    return coalescing_merge(licenses, owners, key, split_right, tasks)


def owner_licenses(owners: DataFrame, licenses: DataFrame, key: str = KEY) -> DataFrame:
    """The merge seen from the owners: each owner row with each license of its account.

    A hot account's license rows are on the joined (not preserved) side here, so
    the join is split into an inner join and the ownerless-account rest, which
    lets a hot account's licenses be dealt to many tasks; the owners side, read
    twice, is the small one.
    """
    return coalescing_merge(owners, licenses, key, split_right=True)


def license_owner_pairs(licenses: DataFrame, owners: DataFrame, key: str = KEY) -> DataFrame:
    """The bare pairing: account, license id and record id, owner name and title."""
    return left_join_on_key(
        licenses.select(key, "id", "license_id"),
        owners.select(key, "full_name", "title"),
        key,
    ).select(key, "id", "license_id", "full_name", "title")
