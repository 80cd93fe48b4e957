"""String expressions for area codes, variable ids and labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of digits the service expects in the area code at each geographic level.
CODE_WIDTHS = {"state": 2, "county": 3, "place": 5}


def pad_code(code: Column, width: int) -> Column:
    """Left-pad an area code with zeros to `width`. Longer codes are never truncated."""
    text = code.cast("string")
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), "0")


def parse_code(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as an area code. Returns null for any other input."""
    return F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def place_key(place: Column, state: Column) -> Column:
    """Build the composite key `<place>_<state>`."""
    return F.concat_ws("_", place, state)


def extract_group_id(variable_id: Column) -> Column:
    """Return the group id prefix of a variable id."""
    return F.substring_index(variable_id, "_", 1)


def is_estimate_of(variable_id: Column, group_id: Column) -> Column:
    """Check whether a variable is one of the group's estimates, not a margin or annotation."""
    return variable_id.startswith(group_id) & variable_id.endswith("E")


def to_estimate_id(margin_id: Column) -> Column:
    """Convert a margin of error id to the corresponding estimate id."""
    return F.regexp_replace(margin_id, r"M\z", "E")


def to_margin_id(estimate_id: Column) -> Column:
    """Convert an estimate id to the service's id for its margin of error."""
    return F.regexp_replace(estimate_id, r"E\z", "M")


def first_non_empty(preferred: Column, fallback: Column) -> Column:
    """Return `preferred`, or `fallback` if it is null or empty."""
    return F.when(preferred != "", preferred).otherwise(fallback)


def short_label(description: Column) -> Column:
    """Shorten a variable's description to its last two levels, delimited by `!!` or `:`."""
    levels = F.split(F.regexp_replace(description, ":", "!!"), "!!")
    last_two = F.slice(levels, F.greatest(F.size(levels) - 1, F.lit(1)), 2)
    return F.regexp_replace(F.array_join(last_two, " - "), r"(?U)\A\s+|\s+\z", "")
