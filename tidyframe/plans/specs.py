"""Declarative descriptions of the two source tables.

The cleaning recipes are generic; a :class:`TableSpec` says which columns are the
join key, which hold dates, ints and doubles, and which form a person's name.
Column names are given in their cleaned form and matched against raw headers
by cleaning those, so the same spec serves ``Account Number`` and ``account_number``.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: str
    required: tuple[str, ...] = ()
    date_columns: tuple[str, ...] = ()
    int_columns: tuple[str, ...] = ()
    double_columns: tuple[str, ...] = ()
    name_parts: tuple[str, str, str] | None = None
    display_column: str = "full_name"
    date_format: str = "MM/dd/yyyy"
    typed: dict[str, str] = field(init=False)

    def __post_init__(self) -> None:
        typed = {c: "date" for c in self.date_columns}
        typed.update({c: "int" for c in self.int_columns})
        typed.update({c: "double" for c in self.double_columns})
        object.__setattr__(self, "typed", typed)


# Business owners: one row per officer, member, partner or entity owner of an account.
OWNERS = TableSpec(
    name="owners",
    key="account_number",
    required=("account_number", "full_name"),
    name_parts=("owner_last_name", "owner_first_name", "owner_middle_initial"),
)

# Business licenses: one row per license term; typed columns as published by the city.
LICENSES = TableSpec(
    name="licenses",
    key="account_number",
    required=("account_number", "license_id"),
    date_columns=(
        "application_created_date",
        "application_requirements_complete",
        "payment_date",
        "license_term_start_date",
        "license_term_expiration_date",
        "license_approved_for_issuance",
        "date_issued",
        "license_status_change_date",
    ),
    int_columns=(
        "license_id",
        "site_number",
        "ward",
        "precinct",
        "police_district",
        "community_area",
        "ssa",
    ),
    double_columns=("latitude", "longitude"),
)
