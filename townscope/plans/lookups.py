"""Lookup routes that write tables: created datasets, rejected requests and area matches."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townscope.operators import lookups
from townscope.operators.relational import union_all
from townscope.operators.releases import resolve_dataset_requests
from townscope.plans.parallel import run_concurrently
from townscope.sources.folders import materialize
from townscope.sources.service import SurveyService
from townscope.sources.store import Store
from townscope.tables import DATASETS, GROUPS, RELEASE_KEY

_SUCCESS_OUTCOMES = ("created", "stored", "fetched", "not_found")


def create_datasets(store: Store, log: DataFrame) -> DataFrame:
    """Register each valid, new dataset that was requested, and return every request's outcome."""
    requests = lookups.select_route_requests(log, "datasets", "code", "frequency")
    resolved = materialize(
        resolve_dataset_requests(requests, store.read_or_empty(DATASETS))
    )
    store.append(
        DATASETS,
        resolved.where("outcome = 'created'").withColumnRenamed("new_id", "id"),
    )
    return resolved.select("request_id", "new_id", "outcome")


def validate_estimate_requests(
    store: Store, log: DataFrame, output: Store
) -> DataFrame:
    """Write valid and invalid estimate requests separately; return each request's first error."""
    prevalidated = lookups.check_estimate_requests(log, store.read)
    validated = materialize(lookups.check_groups(prevalidated, store.read(GROUPS)))
    output.replace("accepted_requests", validated.where("error IS NULL").drop("error"))
    output.replace("refused_requests", validated.where("error IS NOT NULL"))
    return validated.select("request_id", "error")


def answer_estimate_requests(
    routes: lookups.Lookups, log: DataFrame, output: Store
) -> DataFrame:
    """Return the estimates for well-formed requests, and write the rejected requests."""
    validated = materialize(lookups.check_estimate_requests(log, routes.read))
    output.replace("refused_requests", validated.where("error IS NOT NULL"))
    return routes.estimates(validated.where("error IS NULL"))


def answer_area_requests(
    routes: lookups.Lookups, log: DataFrame, kind: str, output: Store
) -> DataFrame:
    """Write the `counties` or `places` that match each distinct search; summarize per request."""
    requests = materialize(routes.resolve_states(log, kind))
    matches = output.replace(f"matching_{kind}", routes.matching_areas(requests, kind))
    return lookups.summarize_matches(requests, matches, kind)


def run_lookups(
    store: Store,
    log: DataFrame,
    service: SurveyService,
    output: Store,
    collation: str | None = None,
) -> DataFrame:
    """Process all requests as if in request id order; return each one's `outcome` and `n_items`.

    A created dataset is visible to all later requests. The store is not modified. `output` receives
    the dataset table including the created rows, a `<route>_answers` table per route, and
    `refused_requests`. County and place results carry their search parameters; the matching rows
    are stored once per distinct search in `matching_counties` and `matching_places`. Names are
    compared exactly unless a `collation` is given.
    """
    dataset_requests = lookups.select_route_requests(
        log, "datasets", "code", "frequency"
    )
    datasets = store.read(DATASETS)
    resolved = output.replace(
        "datasets_answers", resolve_dataset_requests(dataset_requests, datasets)
    )
    created = resolved.where("outcome = 'created'")
    routes = lookups.Lookups(store.read, service, created, collation)

    def run_datasets_route() -> DataFrame:
        output.replace(
            DATASETS, union_all([datasets, created.withColumnRenamed("new_id", "id")])
        )
        return resolved.selectExpr("request_id", "outcome", "0 AS n_items")

    def run_list_route(
        route: str, handler: Callable[[DataFrame], DataFrame], items_col: str
    ) -> DataFrame:
        responses = output.replace(f"{route}_answers", handler(log))
        return responses.select(
            "request_id", "outcome", F.size(items_col).alias("n_items")
        )

    def run_states_route() -> DataFrame:
        responses = output.replace("states_answers", routes.states(log))
        return responses.groupBy("request_id", "outcome").agg(
            F.count("state_fips").alias("n_items")
        )

    def run_area_route(kind: str) -> DataFrame:
        search_params = lookups.select_route_requests(
            log, kind, *RELEASE_KEY, "area_name"
        )
        summaries = answer_area_requests(routes, log, kind, output)
        responses = output.replace(
            f"{kind}_answers", summaries.join(search_params, "request_id")
        )
        return responses.selectExpr("request_id", "outcome", "n_matches AS n_items")

    def run_estimates_route() -> DataFrame:
        validated = materialize(
            lookups.check_estimate_requests(log, store.read, created)
        )
        responses = output.replace(
            "estimates_answers", routes.estimates(validated.where("error IS NULL"))
        )
        by_request = responses.groupBy("request_id", F.col("source").alias("outcome"))
        rejected = validated.dropna(subset="error").selectExpr(
            "request_id", "error", "0"
        )
        return by_request.agg(F.count("estimate").alias("n_items")).union(rejected)

    jobs = {
        "estimates": run_estimates_route,
        "counties": partial(run_area_route, "counties"),
        "places": partial(run_area_route, "places"),
        "variables": partial(
            run_list_route, "variables", routes.variables, "variable_ids"
        ),
        "groups": partial(run_list_route, "groups", routes.groups, "group_ids"),
        "years": partial(run_list_route, "years", routes.years, "years"),
        "states": run_states_route,
        "datasets": run_datasets_route,
    }
    results = zip(jobs, run_concurrently(store.spark, jobs.values()))
    unrouted_requests = (
        log.where(~F.col("route").isin(*jobs)).select("request_id", "route").distinct()
    )
    outcomes = union_all(
        [
            unrouted_requests.selectExpr(
                "*", "'unknown_route' AS outcome", "0L AS n_items"
            ),
            *(df.withColumn("route", F.lit(route)) for route, df in results),
        ]
    )
    outcomes = output.replace("request_outcomes", outcomes)
    rejected = outcomes.where(~F.col("outcome").isin(*_SUCCESS_OUTCOMES))
    output.replace(
        "refused_requests",
        rejected.selectExpr("request_id", "route", "outcome AS reason"),
    )
    return outcomes
