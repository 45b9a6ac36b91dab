"""Shared DuckDB SQL fragments for tokenising and trimming text."""

SPACE = r"[\t-\r\x{85}\p{Z}]"
NON_SPACE = r"[^\t-\r\x{85}\p{Z}]"


def words(text: str) -> str:
    """Return SQL that splits ``text`` into tokens on Unicode whitespace."""
    return f"regexp_extract_all(coalesce({text}, ''), '{NON_SPACE}+')"


def strip(text: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace from ``text``."""
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"
