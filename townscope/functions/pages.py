"""Expressions that extract the range of survey years from a dataset's HTML release page."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_NON_TEXT = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)"
_HEADING = rf"(?is)<h1(?=[\s/>]){_ATTRIBUTES}>(.*?)(?:</h1\s*>|\z)"
_TAG = rf"</?[A-Za-z]{_ATTRIBUTES}>"
_YEAR_RANGE = r"\( *([0-9]{1,4}) *- *([0-9]{1,4}) *\)"


def extract_headings(html: Column) -> Column:
    """Return the text of each `h1` element in document order, with inner tags stripped."""
    raw_headings = F.regexp_extract_all(
        F.regexp_replace(html, _NON_TEXT, ""), F.lit(_HEADING)
    )
    return F.transform(
        raw_headings, lambda heading: F.regexp_replace(heading, _TAG, "")
    )


def extract_years(headings: Column) -> Column:
    """Expand the first `(start-end)` range in the headings into an inclusive array of years.

    Returns an empty array for a reversed range, and null if no heading contains a range.
    """
    text = F.array_join(headings, "\n")
    start, end = (
        F.regexp_extract(text, _YEAR_RANGE, group_idx).try_cast("int")
        for group_idx in (1, 2)
    )
    return F.when(start <= end, F.sequence(start, end)).when(start > end, F.array())
