"""Helpers to compose reference SQL texts from named parts."""

from __future__ import annotations

AS_OF_SQL = "TIMESTAMP '2025-01-01 00:00:00'"
"""The standard run time used by the reference SQL texts."""


def with_ctes(*parts: tuple[str, str], select: str) -> str:
    """``WITH name AS (body), ... select``; later parts may use earlier ones."""
    ctes = ",\n".join(f"{name} AS (\n{body}\n)" for name, body in parts)
    return f"WITH {ctes}\n{select}"
