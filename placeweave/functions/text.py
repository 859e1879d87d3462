"""Cleaning, serialising and comparing text. Everything here runs in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def remove_nul_chars(text: Column | str) -> Column:
    """Remove NUL characters, which relational databases reject."""
    return F.replace(text, F.lit("\0"))


def to_compact_json(value: Column | str) -> Column:
    """Serialise an array or struct to JSON, keeping null fields and removing NUL characters."""
    json_text = F.to_json(value, {"ignoreNullFields": "false"})
    # Temporarily replace escaped backslashes, so a literal "\u0000" in the data is not mistaken for a NUL.
    escaped_backslash = F.lit(r"\\")
    placeholder = F.lit("\0")
    return F.replace(
        F.replace(
            F.replace(json_text, escaped_backslash, placeholder), F.lit(r"\u0000")
        ),
        placeholder,
        escaped_backslash,
    )


def normalize_name(name: Column | str) -> Column:
    """Trim and lowercase a name; null if the result is empty."""
    return F.nullif(F.lower(F.trim(remove_nul_chars(name))), F.lit(""))


def normalize_words(text: Column | str) -> Column:
    """Return the lowercased alphanumeric tokens joined by two spaces, or null if there are none."""
    spaced_words = F.regexp_replace(
        F.lower(remove_nul_chars(text)), r"[^\p{L}\p{N}]+", "  "
    )
    return F.nullif(F.trim(spaced_words), F.lit(""))


def distinct_words(text: Column | str) -> Column:
    """Return the distinct lowercased alphanumeric tokens."""
    return F.array_distinct(
        F.regexp_extract_all(
            F.lower(remove_nul_chars(text)), F.lit(r"[\p{L}\p{N}]+"), 0
        )
    )
