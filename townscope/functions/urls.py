"""URL builders for each kind of survey service request. URLs never include an API key."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from townscope.functions.bodies import REQUIRED_PARAMS
from townscope.functions.text import CODE_WIDTHS, pad_code


def _area_filter(level: str) -> Column:
    return F.concat(
        F.lit(f"{level}:"), pad_code(F.col(f"{level}_fips"), CODE_WIDTHS[level])
    )


def _concat_parts(*parts: Column | str) -> Column:
    return F.concat(*(F.lit(part) if isinstance(part, str) else part for part in parts))


@dataclass(frozen=True)
class Endpoints:
    """Service base URLs. In `release_page`, `%s` is a placeholder for the dataset's frequency."""

    data: str = "https://survey.example/data"
    release_page: str = "https://survey.example/data-sets/acs-%syear.html"

    def url(self, kind: str) -> Column:
        """Build the URL for a request of the given kind from the request's columns."""
        dataset = F.col("dataset_id")
        if kind == "years":
            return F.format_string(self.release_page, F.right(dataset, F.lit(1)))
        return _concat_parts(
            f"{self.data}/",
            F.col("year").cast("string"),
            "/acs/",
            dataset,
            _url_suffix(kind),
        )

    def url_of_any_kind(self) -> Column:
        """Build the URL for each request based on its `kind` column."""
        return F.coalesce(
            *(F.when(F.col("kind") == kind, self.url(kind)) for kind in REQUIRED_PARAMS)
        )


def _url_suffix(kind: str) -> Column:
    if kind == "groups":
        return F.lit("/groups")
    if kind == "variables":
        return _concat_parts("/groups/", F.col("group_id"), ".json")
    if kind == "states":
        return F.lit("?get=NAME&for=state:*")

    state_filter = _area_filter("state")
    if kind in ("counties", "places"):
        return _concat_parts(
            f"?get=NAME&for={'place' if kind == 'places' else 'county'}:*&in=",
            state_filter,
        )

    query_prefix = _concat_parts("?get=", F.array_join("variable_ids", ","), "&for=")
    if kind == "statewide":
        return _concat_parts(query_prefix, "place:*&in=", state_filter)
    if kind in ("estimates", "margins"):
        substate_filter = F.coalesce(_area_filter("place"), _area_filter("county"))
        return _concat_parts(
            query_prefix, F.concat_ws("&in=", substate_filter, state_filter)
        )
    raise ValueError(f"unknown kind of request: {kind}")
