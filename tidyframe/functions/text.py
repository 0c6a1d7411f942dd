"""Text rules for names, keys and padding.

Spark's ``trim`` removes only U+0020 spaces; tabs, line breaks and no-break
spaces are data and stay. Title case lower-cases a value and upper-cases the
first character and each character right after a U+0020 space, so ``O'NEIL``
becomes ``O'neil`` and ``SMITH-JONES`` becomes ``Smith-jones``. A character
without an upper case of its own becomes several, as ``ß`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a top-level column by its exact name, even one holding dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def trim_spaces(col: Column) -> Column:
    """Drop leading and trailing U+0020 spaces; an all-space value becomes ''."""
    return F.trim(col)


def key_text(col: Column) -> Column:
    """A join key as text without its space padding; leading zeros stay."""
    return F.trim(col.cast("string"))


def title_case(col: Column) -> Column:
    """Title-case a name part (a word starts only after a space), then trim spaces.

    ``initcap`` gives letters like ``ǆ`` their title case instead, so it only serves
    values whose words all start with ASCII characters.
    """
    words = F.transform(F.split(F.lower(col), " "), lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 2**31 - 1)))
    return F.trim(F.when(col.rlike(r"(^| )[^\x00-\x7F]"), F.array_join(words, " ")).otherwise(F.initcap(col)))


def display_name(last: Column, first: Column, middle: Column) -> Column:
    """``Last, First M``: NULL parts and their separators are skipped, empty parts kept.

    Never NULL: three NULL parts give ''.
    """
    return F.trim(F.concat_ws(" ", F.concat_ws(", ", last, first), middle))


def strict_display_name(last: Column, first: Column, middle: Column) -> Column:
    """``Last,First M`` with no space after the comma; NULL when any part is NULL."""
    return F.trim(F.concat(last, F.lit(","), first, F.lit(" "), middle))
