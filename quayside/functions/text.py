"""Text decoding that tolerates malformed input and runs entirely in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF_8, LATIN_1, UTF_16LE = CHARSETS = ("UTF-8", "ISO-8859-1", "UTF-16LE")

# Regexes for hex-encoded UTF-16LE. Spark's `decode` throws on ill-formed input, so these are
# replaced first: a truncated surrogate pair, a lone surrogate, or a trailing odd byte.
_WELL_FORMED = "(?:..(?!D[89A-F])..|..D[89AB]..D[C-F])*+"
_ILL_FORMED = "(?:..D[89AB]..$|....|..)"
_REPLACEMENT = "FDFF"

WORD_SEPARATORS = "\t\r\n|"


def to_text(payload: Column, charset: Column) -> Column:
    """Decode the payload, replacing each ill-formed sequence with U+FFFD as Unicode recommends.

    Charsets other than ISO-8859-1 and UTF-16LE fall back to UTF-8. Byte order marks are preserved.
    """
    sanitized_hex = F.regexp_replace(
        F.hex(payload), rf"\G({_WELL_FORMED}){_ILL_FORMED}", f"$1{_REPLACEMENT}"
    )
    return (
        F.when(charset == LATIN_1, F.decode(payload, LATIN_1))
        .when(charset == UTF_16LE, F.decode(F.unhex(sanitized_hex), UTF_16LE))
        .otherwise(F.make_valid_utf8(payload.cast("string")))
    )


def is_well_formed(payload: Column, charset: Column) -> Column:
    """Return whether `to_text` decodes the payload without replacements, or null if it is null."""
    return (
        F.when(payload.isNull(), None)
        .when(charset == LATIN_1, True)
        .when(charset == UTF_16LE, F.hex(payload).rlike(f"^{_WELL_FORMED}$"))
        .otherwise(F.is_valid_utf8(payload.cast("string")))
    )


def words(text_col: str) -> Column:
    """Split text on spaces, tabs, line breaks and pipes, dropping empty tokens."""
    normalized = F.col(text_col)
    for separator in WORD_SEPARATORS:
        normalized = F.replace(normalized, F.lit(separator), F.lit(" "))
    return F.array_remove(F.split(normalized, " "), "")
