"""Survey service interface for jobs: takes a DataFrame of requests and returns the responses."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townscope.functions.bodies import REQUIRED_PARAMS
from townscope.operators.relational import join_on
from townscope.tables import AREA_KEY, NULLABLE_FIPS_COLUMNS, RELEASE_KEY

# The key columns for each kind of request.
REQUEST_KEYS_BY_KIND = {
    "years": ("dataset_id",),
    "groups": RELEASE_KEY,
    "variables": (*RELEASE_KEY, "group_id"),
    "states": RELEASE_KEY,
    "counties": (*RELEASE_KEY, "state_fips"),
    "places": (*RELEASE_KEY, "state_fips"),
    "estimates": (*RELEASE_KEY, *AREA_KEY),
    "margins": (*RELEASE_KEY, *AREA_KEY),
    "statewide": (*RELEASE_KEY, "state_fips"),
}


class SurveyService(Protocol):
    """Interface for survey API clients."""

    def answer(self, kind: str, requests: DataFrame) -> DataFrame:
        """Return every attempt made for `requests`, with the columns of the response log.

        Requests must have the `REQUEST_KEYS_BY_KIND` columns for their kind, plus `variable_ids`
        if they ask for estimates or margins of error.
        """


@dataclass(frozen=True)
class RecordedService:
    """Replays responses from a log of earlier calls, without network access.

    A request matches all logged responses with the same request key, regardless of how their
    variables were batched. A request missing from the log yields no rows and is reported by
    `find_unanswered_requests`.
    """

    log: DataFrame

    def answer(self, kind: str, requests: DataFrame) -> DataFrame:
        """Return the logged attempts that match `requests` on the request key."""
        logged = self.log.where(F.col("kind") == kind)
        return join_on(
            logged, requests, REQUEST_KEYS_BY_KIND[kind], "semi", NULLABLE_FIPS_COLUMNS
        )


def find_unanswered_requests(
    kind: str, requests: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the planned requests, sent or not, that no valid response covers.

    `responses` must already be validated, with the result in its `good` column. Requests with
    `variable_ids` keep only the ids that are missing from the valid responses.
    """
    join_keys = REQUEST_KEYS_BY_KIND[kind]
    valid = responses.where("good")
    columns = [F.lit(kind).alias("kind"), *join_keys]
    if "variable_ids" not in REQUIRED_PARAMS[kind]:
        return (
            join_on(requests, valid, join_keys, "anti", NULLABLE_FIPS_COLUMNS)
            .select(*columns)
            .distinct()
        )
    covered = valid.groupBy(*join_keys).agg(
        F.flatten(F.collect_set("variable_ids")).alias("covered")
    )
    missing_ids = F.array_except("variable_ids", F.coalesce("covered", F.array()))
    joined = join_on(requests, covered, join_keys, "left", NULLABLE_FIPS_COLUMNS)
    return joined.select(*columns, missing_ids.alias("variable_ids")).where(
        "size(variable_ids) > 0"
    )
