"""Cleaning rules for raw text, enumerations and money, as Column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.schemas import MONEY


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Strip leading and trailing spaces (tabs stay); an empty result becomes NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def clean_email(c: str | Column) -> Column:
    """Clean text, lower-cased."""
    return F.lower(clean_text(c))


def clean_enum(c: str | Column, allowed: Iterable[str]) -> Column:
    """Trimmed, lower-cased value when it is one of ``allowed``, else NULL."""
    v = F.lower(F.trim(_col(c)))
    return F.when(v.isin(list(allowed)), v)


def money(c: str | Column, default: str | None = None) -> Column:
    """Cast to money (decimal(12,2)); NULL becomes ``default`` when one is given."""
    v = _col(c).cast(MONEY)
    return F.coalesce(v, F.lit(default).cast(MONEY)) if default is not None else v


def parse_instant(text: str | Column) -> Column:
    """ISO-8601 text with ``Z`` or an offset as a UTC instant (NULL stays NULL)."""
    t = _col(text)
    return F.try_to_timestamp(F.regexp_replace(t, "Z$", "+00:00"))
