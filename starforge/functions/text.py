"""Text expressions.

The source systems compare text ignoring case and trailing spaces.  Where a
join, group or partition must treat such spellings as one value, it uses
:func:`fold`, and outputs keep their original spelling.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: str | Column) -> Column:
    """Comparison form of a text value: trailing spaces removed, upper-cased."""
    return F.upper(F.rtrim(_col(c)))


def decode(c: str | Column, mapping: Mapping[str, str], default: str = "n/a") -> Column:
    """Trim, upper-case and map a code to its label; anything else (NULL and
    blank included) gets ``default``."""
    key = F.upper(F.trim(_col(c)))
    out = None
    for code, label in mapping.items():
        cond = key == F.lit(code.upper())
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def map_synonyms(c: str | Column, groups: Mapping[str, Iterable[str]],
                 default: str = "n/a") -> Column:
    """Map several spellings (compared trimmed and upper-cased) to one label."""
    key = F.upper(F.trim(_col(c)))
    out = None
    for label, spellings in groups.items():
        cond = key.isin([s.upper() for s in spellings])
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def standardize(c: str | Column, aliases: Mapping[str, Iterable[str]],
                blank: str = "n/a") -> Column:
    """Open mapping: known spellings become their standard value, blank or
    NULL becomes ``blank`` and every other value passes through trimmed."""
    raw = _col(c)
    key = F.upper(F.trim(raw))
    out = None
    for label, spellings in aliases.items():
        cond = key.isin([s.upper() for s in spellings])
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    blank_cond = raw.isNull() | (F.trim(raw) == F.lit(""))
    out = F.when(blank_cond, F.lit(blank)) if out is None else out.when(blank_cond, F.lit(blank))
    return out.otherwise(F.trim(raw))


def strip_prefix(c: str | Column, prefix: str) -> Column:
    """Remove one leading ``prefix`` (any case) if present."""
    raw = _col(c)
    return F.when(F.upper(raw).startswith(prefix.upper()),
                  F.substring(raw, len(prefix) + 1, 1 << 30)).otherwise(raw)


def leading_padded(c: str | Column, side: str = "leading") -> Column:
    """True when a value is padded with spaces.

    ``side="leading"`` compares the value without trailing spaces to the
    value without any outer spaces, so only a leading space flags (trailing
    spaces are invisible to a comparison that ignores them).  ``side="both"``
    flags either side.  NULL never flags.
    """
    raw = _col(c)
    if side == "both":
        return F.coalesce(raw != F.trim(raw), F.lit(False))
    return F.coalesce(F.rtrim(raw) != F.trim(raw), F.lit(False))
