"""Shared DuckDB SQL fragments for vector operations."""


def all_finite(vector: str) -> str:
    """Return SQL that checks ``vector`` has no null, NaN or infinite elements."""
    return f"len([x FOR x IN {vector} IF isfinite(x)]) = len({vector})"


def is_usable(vector: str, width: int) -> str:
    """Return SQL that checks ``vector`` has exactly ``width`` finite values, not all zero."""
    has_nonzero = f"len([x FOR x IN {vector} IF x <> 0]) > 0"
    return f"(len({vector}) = {width} AND {all_finite(vector)} AND {has_nonzero})"


def l2_normalize(vector: str) -> str:
    """Return SQL that scales a list of doubles to unit L2 norm, or null for a zero vector."""
    norm = f"sqrt(list_sum([y * y FOR y IN {vector}]))"
    return f"CASE WHEN {norm} > 0 THEN [x / {norm} FOR x IN {vector}] END"


def cosine(left: str, right: str) -> str:
    """Return SQL for cosine similarity of two lists of doubles; null if either is null or zero."""

    def dot(a: str, b: str) -> str:
        return f"list_sum([p[1] * p[2] FOR p IN list_zip({a}, {b})])"

    return (
        f"{dot(left, right)} / nullif(sqrt({dot(left, left)} * {dot(right, right)}), 0)"
    )
