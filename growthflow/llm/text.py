"""Column expressions for text processing. All of them run natively in the JVM."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    greatest,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    translate,
    when,
)


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all matches of a regular expression in the text."""
    return regexp_extract_all(text, lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``.

    A named column does not guarantee this: the optimizer may inline its expression into a filter
    or a ``transform`` lambda, which would re-tokenize the text once per word.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def one_based_range(count: Column) -> Column:
    """Return the integers from 1 to ``count``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(1), count)).otherwise(
        array().cast("array<int>")
    )


def covered_length(spans: Column) -> Column:
    """Return the length of the union of non-negative ``struct<start, stop>`` spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        stop = greatest(acc["stop"], span["stop"])
        added_length = stop - greatest(acc["stop"], span["start"])
        return struct(
            (acc["length"] + added_length).alias("length"), stop.alias("stop")
        )

    initial = struct(lit(0).cast("long").alias("length"), lit(0).alias("stop"))
    return aggregate(sort_array(spans), initial, merge_span)["length"]
