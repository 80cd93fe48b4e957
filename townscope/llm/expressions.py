"""Column expressions on texts and arrays whose cost stays near linear in a document's length."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: int, end: int>>"


def evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, however often `use` refers to it.

    An expression inside the lambda of an array function is otherwise evaluated for each element.
    """
    return F.transform(F.array(value), lambda bound: use(bound))[0]


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def or_empty(values: Column) -> Column:
    """Replace a null array with an empty one."""
    return F.coalesce(values, F.array())


def index_range(count: Column) -> Column:
    """Return 0 to `count` - 1, or nothing if `count` is not positive."""
    return or_empty(F.when(count > 0, F.sequence(F.lit(0), count - 1)))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running result of an associative function, in a logarithmic number of sweeps."""

    def sweep(partial: Column, level: Column) -> Column:
        reach = F.pow(2, level).cast("int")
        return F.transform(
            partial,
            lambda x, i: F.when(i >= reach, combine(partial[i - reach], x)).otherwise(
                x
            ),
        )

    return evaluate_once(
        values, lambda v: F.aggregate(index_range(F.ceil(F.log2(F.size(v)))), v, sweep)
    )


def sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine every `width` consecutive values, by doubling. The combined parts may overlap."""
    if width == 1:
        return values
    shift = width // 2

    def pair_up(halves: Column) -> Column:
        count = F.greatest(F.size(halves) - shift, F.lit(0))
        return F.zip_with(
            F.slice(halves, 1, count), F.slice(halves, shift + 1, count), combine
        )

    return evaluate_once(sliding_reduce(values, width - shift, combine), pair_up)


def span(start: Column, end: Column) -> Column:
    """Return a range whose end is exclusive."""
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge spans that overlap or touch, and return the maximal ones in order."""

    def merged(edges: Column) -> Column:
        starts, ends = edges["starts"], edges["ends"]
        opening = F.filter(
            starts, lambda at, i: F.ifnull(at > F.get(ends, i - 1), F.lit(True))
        )
        closing = F.filter(
            ends, lambda at, i: F.ifnull(at < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(opening, closing, span)

    starts = F.sort_array(spans["start"])
    ends = F.sort_array(spans["end"])
    return evaluate_once(F.struct(starts.alias("starts"), ends.alias("ends")), merged)


def total_span_length(spans: Column) -> Column:
    """Return the sum of the lengths of spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"]
    )
