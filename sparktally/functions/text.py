"""Text cleaning and tokenising expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by cleaning: ASCII letters and digits plus the 29 code points
# that Python 3's ``\s`` matches in str patterns (U+0009-U+000D, U+001C-U+001F,
# U+0085 and the Unicode separators: space, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000). Everything else is deleted.
NOT_KEPT_BY_CLEANING = r"[^a-zA-Z0-9\t-\r\x1c-\x1f\x85\p{Z}]"

# Tokens are separated by a space, a carriage return or a line feed only; tabs
# and no-break spaces stay inside a token.
TOKEN_SEPARATORS = r"[ \r\n]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Delete every character that is not an ASCII letter, digit or whitespace.

    Cleaning deletes rather than separates: ``well-known`` becomes
    ``wellknown`` and ``café`` becomes ``caf``.
    """
    return F.regexp_replace(_col(c), NOT_KEPT_BY_CLEANING, "")


def split_tokens(c: str | Column) -> Column:
    """Array of the non-empty pieces of ``c`` between token separators."""
    return F.filter(F.split(_col(c), TOKEN_SEPARATORS), lambda t: t != "")


def clean_tokens(c: str | Column) -> Column:
    """Array of cleaned, lower-cased, non-empty tokens of a line."""
    return split_tokens(F.lower(clean_text(c)))


def clean_token_pieces(c: str | Column) -> Column:
    """Cleaned, lower-cased tokens, split so that only an empty line gives an empty piece.

    Runs of separators become one space and the line's outer separators are
    dropped before splitting, so positions count non-empty tokens without a
    higher-order filter (which would leave whole-stage code generation).
    """
    text = F.lower(clean_text(c))
    single = F.regexp_replace(text, f"{TOKEN_SEPARATORS}+", " ")
    return F.split(F.regexp_replace(single, r"\A | \z", ""), " ")


def raw_tokens(c: str | Column) -> Column:
    """Array of raw tokens, each lower-cased, punctuation kept."""
    return F.transform(split_tokens(c), lambda t: F.lower(t))


def source_key(c: str | Column) -> Column:
    """Normalised source name: each U+0020 space turned into ``_``, then lower case."""
    return F.lower(F.translate(_col(c), " ", "_"))
