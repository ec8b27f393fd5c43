"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    length,
    lit,
    regexp_extract_all,
    replace,
    sequence,
    transform,
    translate,
    when,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide as integers, avoiding the precision loss of doubles."""
    return call_function("div", dividend, lit(divisor))


def index_range(limit: Column) -> Column:
    """Return the integers from 0 to ``limit - 1``, or an empty array if ``limit`` is not positive."""
    return when(limit > 0, sequence(lit(0), limit - 1)).otherwise(array())


def words(text: Column) -> Column:
    """Split ``text`` into words, returning an empty array for null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def count_occurrences(text: Column, character: Column | str) -> Column:
    """Count the occurrences of ``character`` in ``text``."""
    return length(text) - length(replace(text, lit(character)))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
