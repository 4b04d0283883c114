"""Text cleaning and matching expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a form's trim removes at both ends: space, tab, line feed,
# carriage return, NUL and vertical tab.
TRIM_CHARACTERS = " \t\n\r\x00\x0b"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def form_trim(c: str | Column) -> Column:
    """Trim form whitespace (space, tab, LF, CR, NUL, VT) from both ends.

    Spark's ``trim`` removes spaces only, so the set is passed explicitly.
    """
    return F.btrim(_col(c), F.lit(TRIM_CHARACTERS))


def contains_text(c: str | Column, term: str, ignore_accents: bool = False) -> Column:
    """Literal substring match ignoring case; null never matches.

    Accents count by default; ``ignore_accents=True`` compares under the
    case- and accent-insensitive ``UNICODE_CI_AI`` collation.
    """
    if ignore_accents:
        return F.collate(_col(c), "UNICODE_CI_AI").contains(F.lit(term))
    return F.lower(_col(c)).contains(F.lower(F.lit(term)))


def like_pattern(term: str) -> str:
    """A ``LIKE`` pattern matching ``term`` anywhere in a value.

    ``%`` and ``_`` in the term stay wildcards; a backslash is doubled so it
    reads as a literal character under the default escape.
    """
    return "%" + term.replace("\\", "\\\\") + "%"


def matches_pattern(c: str | Column, term: str) -> Column:
    """Case-insensitive ``LIKE '%term%'``; null never matches."""
    return _col(c).ilike(like_pattern(term))


def name_key(c: str | Column, collation: str | None = None) -> Column:
    """Sort key for names: ignore case. Nulls sort first in ascending order.

    With ``collation`` (for example ``'UNICODE_CI'``) the value is compared
    under that collation instead of by lower-cased code points.
    """
    if collation is not None:
        return F.collate(_col(c), collation)
    return F.lower(_col(c))


def normalise_role(c: str | Column) -> Column:
    """``Admin`` only for the exact raw value ``Admin``; anything else is ``Cashier``."""
    return F.when(_col(c) == F.lit("Admin"), F.lit("Admin")).otherwise(F.lit("Cashier"))
