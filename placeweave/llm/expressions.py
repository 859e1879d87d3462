"""Column expression helpers shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = r"[\x20\x09-\x0D]"
NON_WHITESPACE = r"[^\x20\x09-\x0D]"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"{WHITESPACE}+"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a higher-order function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match with the n-th element of ``replacements``. The pattern must not match an empty string."""
    segments = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda prefix, repl: F.concat_ws("", prefix, repl),
    )
    return F.array_join(segments, "")
