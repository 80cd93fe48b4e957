"""Resolve batches of lookup requests from the store, falling back to the survey service.

Many requests share a lookup key, so each distinct key is resolved once and the result is joined
back to its requests. Only keys missing from the store are sent to the service, and fetched results
are never written to the store.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from townscope.functions.columns import first_matching_label
from townscope.functions.text import extract_group_id, parse_code
from townscope.operators import decode
from townscope.operators.names import apply_collation
from townscope.operators.relational import (
    first_per_key,
    flag_matches,
    join_on,
    semi_join_keys,
    union_all,
)
from townscope.operators.releases import with_list_size, with_year, with_year_id
from townscope.operators.requests import batch_variable_ids
from townscope.sources.folders import materialize
from townscope.sources.service import SurveyService
from townscope.tables import (
    AREA_KEY,
    AREA_TABLES,
    DATASETS,
    ESTIMATES,
    GROUPS,
    NULLABLE_FIPS_COLUMNS,
    PLACE_KEY,
    PLACES,
    RELEASE_KEY,
    RELEASE_ID_KEY,
    VARIABLES,
    YEARS,
    TableReader,
    Table,
)


def select_route_requests(log: DataFrame, route: str, *columns: str) -> DataFrame:
    """Return the distinct requests for a route, selecting `request_id` and `columns`."""
    return log.where(F.col("route") == route).select("request_id", *columns).distinct()


def requested_variables() -> Column:
    """Return the distinct, non-null variable ids of an estimate request."""
    return F.array_distinct(F.array_compact("variable_ids"))


def read_through_cache(
    requests: DataFrame,
    lookup_key: Sequence[str],
    stored: DataFrame,
    fetch: Callable[[DataFrame], DataFrame],
    collation: str | None = None,
) -> DataFrame:
    """Return the rows matching each distinct lookup key, with their source in `outcome`.

    `stored` and the result of `fetch` must contain the `lookup_key` columns. The join on
    `area_name` is null-safe and uses `collation`. `fetch` receives only the keys that have no
    stored row.
    """

    def join_on_key(keys: DataFrame, rows: DataFrame, how: str = "inner") -> DataFrame:
        return join_on(keys, rows, lookup_key, how, ["area_name"], collation=collation)

    distinct_keys = requests.select(*lookup_key).distinct()
    misses = join_on_key(distinct_keys, stored, "anti")
    return union_all(
        [
            join_on_key(distinct_keys, stored).withColumn("outcome", F.lit("stored")),
            join_on_key(misses, fetch(misses)).withColumn("outcome", F.lit("fetched")),
        ]
    )


def _join_answers(
    requests: DataFrame,
    results: DataFrame,
    lookup_key: Sequence[str],
    otherwise: str = "not_found",
) -> DataFrame:
    """Join results to requests; `outcome` is the `error`, else the result's, else `otherwise`."""
    null_error_results = results.withColumn("error", F.lit(None).cast("string"))
    joined = join_on(
        requests,
        null_error_results,
        [*lookup_key, "error"],
        "left",
        ["area_name", "error"],
    )
    return joined.withColumn(
        "outcome", F.coalesce("error", "outcome", F.lit(otherwise))
    )


def _expand_name_filters(areas: DataFrame, name_col: str) -> DataFrame:
    """Emit each area once per `area_name` filter it matches: null (no filter) and its own name."""
    return areas.withColumn("area_name", F.explode(F.array(F.lit(None), name_col)))


def _collect_id_lists(
    results: DataFrame, lookup_key: Sequence[str], output_col: str
) -> DataFrame:
    return results.groupBy(*lookup_key, "outcome").agg(
        F.sort_array(F.collect_set("id")).alias(output_col)
    )


@dataclass(frozen=True)
class Lookups:
    """Lookup route handlers over the tables supplied by `read`. Each takes the request log.

    `created` optionally lists datasets (`new_id`) visible only after the request that created them.
    State, county and place names are compared exactly unless a `collation` is given.
    """

    read: TableReader
    service: SurveyService
    created: DataFrame | None = None
    collation: str | None = None

    def datasets(self, log: DataFrame) -> DataFrame:
        """Look up stored datasets by code or id for requests of any route."""
        requests = log.select(
            "request_id", F.coalesce("code", "dataset_id").alias("asked")
        )
        identifiers = F.explode(F.array_distinct(F.array("id", "code"))).alias("asked")
        stored = (
            self.read(DATASETS)
            .select(identifiers, "*")
            .withColumnRenamed("id", "dataset_id")
        )
        joined = requests.dropna().distinct().join(stored, "asked", "left")
        return joined.select("request_id", *stored.columns)

    def years(self, log: DataFrame) -> DataFrame:
        """Look up a dataset's years, falling back to its latest release page with a year range."""

        def fetch(misses: DataFrame) -> DataFrame:
            pages = decode.decode_release_pages(self._fetch("years", misses))
            response_id_with_range = F.when(
                F.col("years").isNotNull(), F.col("response_id")
            )
            latest = pages.groupBy("dataset_id").agg(
                F.max_by("years", response_id_with_range).alias("years")
            )
            return latest.where("years IS NOT NULL")

        requests = select_route_requests(log, "years", "dataset_id")
        years = F.sort_array(F.collect_set("year")).alias("years")
        stored = self.read(YEARS).groupBy("dataset_id").agg(years)
        results = read_through_cache(requests, ["dataset_id"], stored, fetch)
        return requests.join(results, "dataset_id", "left").selectExpr(
            "request_id",
            "coalesce(outcome, 'not_found') AS outcome",
            "coalesce(years, array()) AS years",
        )

    def groups(self, log: DataFrame) -> DataFrame:
        """Look up the group ids of each requested release."""
        requests = self._requests(log, "groups", *RELEASE_KEY)
        results = read_through_cache(
            requests.where("error IS NULL"),
            RELEASE_KEY,
            self._stored(GROUPS),
            self._fetch_groups,
        )
        joined = _join_answers(
            requests, _collect_id_lists(results, RELEASE_KEY, "group_ids"), RELEASE_KEY
        )
        id_lists = joined.select("request_id", "outcome", "group_ids")
        return with_list_size(id_lists, "group_ids", "n_groups")

    def variables(self, log: DataFrame) -> DataFrame:
        """Look up a group's variable ids. Only groups listed by the service are fetched."""
        lookup_key = [*RELEASE_KEY, "group_id"]
        requests = self._requests(log, "variables", *lookup_key)
        distinct_keys = materialize(
            requests.where("error IS NULL").select(*lookup_key).distinct()
        )
        stored = self._stored(VARIABLES)

        misses = distinct_keys.join(stored, lookup_key, "anti")
        available_groups = self._fetch_groups(misses).selectExpr(
            *RELEASE_KEY, "id AS group_id"
        )
        fetchable_misses = materialize(
            misses.join(available_groups, lookup_key, "semi")
        )
        fetched = decode.decode_variables(self._fetch("variables", fetchable_misses))
        results = union_all(
            [
                distinct_keys.join(stored, lookup_key).withColumn(
                    "outcome", F.lit("stored")
                ),
                fetchable_misses.join(fetched, lookup_key, "left").withColumn(
                    "outcome", F.expr("if(id IS NULL, 'not_found', 'fetched')")
                ),
            ]
        )
        results = _collect_id_lists(results, lookup_key, "variable_ids")
        joined = _join_answers(requests, results, lookup_key, otherwise="unknown_group")
        id_lists = joined.select("request_id", "outcome", "variable_ids")
        return with_list_size(id_lists, "variable_ids", "n_variables")

    def states(self, log: DataFrame) -> DataFrame:
        """Look up a release's states, optionally filtered by name, returning one row per state."""
        lookup_key = [*RELEASE_KEY, "area_name"]
        requests = self._requests(log, "states", *lookup_key)
        joined = _join_answers(
            requests, self.matching_areas(requests, "states"), lookup_key
        )
        return joined.select("request_id", "outcome", "state_fips", "state_name")

    def resolve_states(self, log: DataFrame, route: str) -> DataFrame:
        """Return county or place requests with their resolved `state_fips`, or with an `error`.

        Digits are parsed as the FIPS code. Other text is matched by name, taking the lowest code.
        """
        lookup_key = [*RELEASE_KEY, "state_text"]
        requests = self._requests(log, route, *lookup_key, "area_name")
        parsed_fips = parse_code(F.col("state_text"))
        name_requests = requests.where(
            parsed_fips.isNull() & F.col("state_text").isNotNull()
        )
        fips_by_name = (
            self.matching_areas(
                name_requests.withColumn("area_name", F.col("state_text")), "states"
            )
            .groupBy(*RELEASE_KEY, F.col("area_name").alias("state_text"))
            .agg(F.min("state_fips").alias("state_fips"))
        )
        state_fips = F.when(
            F.col("error").isNull(), F.coalesce(parsed_fips, "state_fips")
        )
        error = F.coalesce("error", F.when(state_fips.isNull(), "unknown_state"))
        resolved = requests.join(fips_by_name, lookup_key, "left")
        return resolved.withColumns({"state_fips": state_fips, "error": error})

    def matching_areas(self, requests: DataFrame, kind: str) -> DataFrame:
        """Return the states, counties or places matching each distinct valid lookup key."""
        level = decode.AREA_LEVELS[kind]
        fips_col = f"{level}_fips"
        name_col = f"{level}_name"
        lookup_key = _area_lookup_key(kind)

        def fetch(misses: DataFrame) -> DataFrame:
            candidates = _expand_name_filters(
                decode.decode_area_entries(self._fetch(kind, misses), kind), name_col
            )
            collated = candidates.withColumn(
                "area_name", apply_collation("area_name", self.collation)
            )
            return first_per_key(collated, [*lookup_key, fips_col], decode.ENTRY_KEY)

        stored = _expand_name_filters(self._stored(AREA_TABLES[kind]), name_col)
        valid_requests = requests.where("error IS NULL")
        matches = read_through_cache(
            valid_requests, lookup_key, stored, fetch, self.collation
        )
        return matches.select(*lookup_key, "outcome", fips_col, name_col)

    def estimates(self, valid_requests: DataFrame) -> DataFrame:
        """Look up estimates for validated requests: one row per variable, with its `source`.

        A place request is served from the store if any of its estimates are stored; the missing
        ones are not fetched.
        """
        requested = valid_requests.select(
            "request_id",
            *RELEASE_KEY,
            "year_id",
            *AREA_KEY,
            F.explode(requested_variables()).alias("variable_id"),
        )
        join_key = [*PLACES.key, "variable_id"]
        place_rows = (
            self.read(ESTIMATES)
            .where("county_fips IS NULL")
            .select(*join_key, "estimate")
        )
        stored = semi_join_keys(
            place_rows, requested.select(*join_key).dropna(), PLACE_KEY
        ).distinct()
        has_stored_estimate = (
            F.count("estimate").over(Window.partitionBy("request_id")) > 0
        )
        source = F.when(has_stored_estimate, "stored").otherwise("fetched")
        with_source = materialize(
            requested.join(stored, join_key, "left").withColumn("source", source)
        )

        misses = with_source.where("source = 'fetched'").drop("estimate")
        misses_with_group = misses.withColumn(
            "group_id", extract_group_id(F.col("variable_id"))
        )
        calls = batch_variable_ids(
            misses_with_group, [*RELEASE_KEY, *AREA_KEY, "group_id"], "variable_id"
        )
        decoded = decode.decode_estimates(
            decode.explode_data_rows(self._fetch("estimates", calls))
        )
        fetched = join_on(
            misses, decoded, decode.FIGURE_KEY, "left", NULLABLE_FIPS_COLUMNS
        )
        results = union_all([with_source.where("source = 'stored'"), fetched])
        return results.select("request_id", "variable_id", "source", "estimate")

    def _requests(self, log: DataFrame, route: str, *columns: str) -> DataFrame:
        return with_release(
            select_route_requests(log, route, *columns), self.read, self.created
        )

    def _stored(self, table: Table) -> DataFrame:
        return with_year(self.read(table), self.read(YEARS)).drop("year_id")

    def _fetch(self, kind: str, requests: DataFrame) -> DataFrame:
        return decode.parse_responses(self.service.answer(kind, requests), kind)

    def _fetch_groups(self, requests: DataFrame) -> DataFrame:
        return decode.decode_groups(
            self._fetch("groups", requests.select(*RELEASE_KEY))
        )


def _area_lookup_key(kind: str) -> list[str]:
    return (
        [*RELEASE_KEY, "area_name"]
        if kind == "states"
        else [*RELEASE_KEY, "state_fips", "area_name"]
    )


def summarize_matches(requests: DataFrame, matches: DataFrame, kind: str) -> DataFrame:
    """Return the match count and lowest matching FIPS code for each county or place request."""
    fips_col = f"{decode.AREA_LEVELS[kind]}_fips"
    lookup_key = _area_lookup_key(kind)
    match_stats = matches.groupBy(*lookup_key, "outcome").agg(
        F.count("*").alias("n_matches"), F.min(fips_col).alias(f"first_{fips_col}")
    )
    return _join_answers(requests, match_stats, lookup_key).selectExpr(
        "request_id",
        "outcome",
        "state_fips",
        "ifnull(n_matches, 0) AS n_matches",
        f"first_{fips_col}",
    )


def with_release(
    requests: DataFrame, read: TableReader, created: DataFrame | None = None
) -> DataFrame:
    """Add each request's `year_id`, and an `error` if its dataset or year is not registered."""
    datasets = read(DATASETS).selectExpr("id AS dataset_id")
    checked = with_year_id(
        flag_matches(requests, datasets, "known"), read(YEARS), "left"
    )
    if created is not None:
        new_datasets = created.selectExpr(
            "new_id AS dataset_id", "request_id AS created_by"
        )
        is_known = F.expr("known OR ifnull(created_by < request_id, false)")
        checked = checked.join(new_datasets, "dataset_id", "left").withColumn(
            "known", is_known
        )
    error = first_matching_label(
        {"unknown_dataset": ~F.col("known"), "unknown_year": F.col("year_id").isNull()}
    )
    return checked.withColumn("error", error).drop("known", "created_by")


def check_estimate_requests(
    log: DataFrame, read: TableReader, created: DataFrame | None = None
) -> DataFrame:
    """Validate estimate requests, setting `error` to the first parameter or release error found."""
    requests = select_route_requests(
        log, "estimates", *RELEASE_KEY, *AREA_KEY, "variable_ids"
    )
    parameter_error = first_matching_label(
        {
            "no_variables": F.get(requested_variables(), 0).isNull(),
            "no_geography": F.coalesce(*AREA_KEY).isNull(),
            "state_required": F.col("state_fips").isNull(),
            "county_and_place": F.col("county_fips").isNotNull()
            & F.col("place_fips").isNotNull(),
        }
    )
    return with_release(requests, read, created).withColumn(
        "error", F.coalesce(parameter_error, "error")
    )


def check_groups(requests: DataFrame, groups: DataFrame) -> DataFrame:
    """Set `error` on otherwise valid estimate requests for a variable whose group is not stored."""
    requested_groups = requests.where("error IS NULL").select(
        "request_id",
        *RELEASE_ID_KEY,
        F.explode(F.transform(requested_variables(), extract_group_id)).alias("id"),
    )
    unmatched_requests = (
        requested_groups.join(groups, list(GROUPS.key), "anti")
        .select("request_id")
        .distinct()
    )
    flagged = flag_matches(requests, unmatched_requests, "unknown")
    error = F.coalesce("error", F.when(F.col("unknown"), "unknown_group"))
    return flagged.withColumn("error", error).drop("unknown")
