"""Column expressions for tokenizing and cleaning text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_substr,
    substring,
    substring_index,
    transform,
)

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
_WORD_CHARACTER = r"\P{IsWhite_Space}"
MIN_TOKEN_LENGTH = 3


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace from ``text``."""
    return btrim(text, lit(WHITE_SPACE))


def words(text: Column | str, shortest: int = 1) -> Column:
    """Split on Unicode whitespace, keeping words of at least ``shortest`` code points.

    Null text yields an empty array.
    """
    pattern = lit(f"{_WORD_CHARACTER}{{{shortest},}}")
    return regexp_extract_all(coalesce(text, lit("")), pattern, 0)


def tokens(text: Column | str) -> Column:
    """Return lowercased words of at least ``MIN_TOKEN_LENGTH`` code points, keeping punctuation."""
    return transform(words(text, MIN_TOKEN_LENGTH), lambda word: lower(word))


def has_token(text: Column | str) -> Column:
    """Check whether :func:`tokens` would return any tokens; much cheaper than tokenizing."""
    return regexp_like(text, lit(f"{_WORD_CHARACTER}{{{MIN_TOKEN_LENGTH}}}"))


def first_word(text: Column | str) -> Column:
    """Return the first word delimited by Unicode whitespace, or null if there is none."""
    return regexp_substr(text, lit(f"{_WORD_CHARACTER}+"))


def is_one_word(text: Column | str) -> Column:
    """Check whether ``text`` is non-empty and contains no Unicode whitespace."""
    return regexp_like(text, lit(rf"\A{_WORD_CHARACTER}+\z"))


def tagged_tokens(text: Column | str) -> Column:
    """Normalize ``WORD/TAG`` tokens to ``word/TA``: lowercase word, tag truncated to two letters.

    Drops malformed tokens (those without exactly one slash) and punctuation (tokens whose
    truncated tag is not alphabetic).
    """

    def normalize_token(token: Column) -> Column:
        word = substring_index(token, "/", 1)
        tag = substring_index(token, "/", -1)
        return concat_ws("/", lower(word), substring(tag, 1, 2))

    token_pattern = r"\A[^/]*/\p{L}(\p{L}[^/]*)?\z"
    return transform(
        F.filter(words(text), lambda token: token.rlike(token_pattern)), normalize_token
    )
