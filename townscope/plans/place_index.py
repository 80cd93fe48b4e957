"""A copy of the place estimates optimized for point lookups without a full scan.

The estimates table is partitioned by release, so a place's estimates are spread over one row group
per release. This copy co-locates them: every write is range-partitioned by place, so readers can
skip other files and row groups using column statistics and Bloom filters.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townscope.operators.lookups import select_route_requests
from townscope.operators.relational import repartition_by_area, join_on, semi_join_keys
from townscope.plans.browse import find_rows
from townscope.session import tune_partition_sizes
from townscope.sources.folders import materialize
from townscope.sources.store import Store, conform_to_schema
from townscope.tables import AREA_HASH, ESTIMATES, PLACE_KEY, IS_PLACE_ROW

PLACE_ESTIMATES = replace(
    ESTIMATES, name="place_figures", partition_by=(), cluster_by=(), has_copies=False
)


def _get_distinct_place_estimates(estimates: DataFrame) -> DataFrame:
    return (
        repartition_by_area(
            conform_to_schema(estimates, PLACE_ESTIMATES).where(IS_PLACE_ROW)
        )
        .distinct()
        .drop(AREA_HASH)
    )


@dataclass(frozen=True)
class PlaceIndex:
    """A store's deduplicated index of place estimates."""

    store: Store

    def rebuild(self, estimates: DataFrame) -> DataFrame:
        """Overwrite the index with the place rows of `estimates`, and return them."""
        partitioned = _get_distinct_place_estimates(estimates).repartitionByRange(
            *PLACE_KEY, "variable_id"
        )
        with tune_partition_sizes(self.store.spark, estimates.count()):
            return self.store.replace(PLACE_ESTIMATES, partitioned)

    def append(self, estimates: DataFrame) -> DataFrame:
        """Append and return place rows with new keys. Only the incoming places are looked up."""
        incoming = materialize(_get_distinct_place_estimates(estimates))
        existing = semi_join_keys(
            self.store.read_or_empty(PLACE_ESTIMATES),
            incoming.select(*PLACE_KEY),
            PLACE_KEY,
        )
        new_rows = join_on(
            incoming, existing, ESTIMATES.key, "anti", ["county_fips"], unique=True
        )
        return self.store.append(
            PLACE_ESTIMATES, new_rows.repartitionByRange(*PLACE_KEY, "variable_id")
        )

    def find(
        self,
        state_fips: int,
        place_fips: int,
        dataset_id: str | None = None,
        year_id: int | None = None,
        group_id: str | None = None,
        variable_id: str | None = None,
    ) -> DataFrame:
        """Return the estimates for one place. Filters left as None are ignored."""
        int_filters = {
            "state_fips": state_fips,
            "place_fips": place_fips,
            "year_id": year_id,
        }
        str_filters = {
            "dataset_id": dataset_id,
            "group_id": group_id,
            "variable_id": variable_id,
        }
        return find_rows(self.store, PLACE_ESTIMATES, **int_filters, **str_filters)

    def for_requests(self, log: DataFrame) -> DataFrame:
        """Return all estimates for each place in the estimate requests, with its `n_requests`.

        A place without estimates gets one row with null estimate columns.
        """
        requests = select_route_requests(log, "estimates", *PLACE_KEY).dropna()
        request_counts = materialize(
            requests.groupBy(*PLACE_KEY).agg(F.count("*").alias("n_requests"))
        )
        stored = self.store.read(PLACE_ESTIMATES)
        estimates = semi_join_keys(stored, request_counts.select(*PLACE_KEY), PLACE_KEY)
        with tune_partition_sizes(self.store.spark, stored.count()):
            return materialize(
                request_counts.join(estimates.hint("merge"), list(PLACE_KEY), "left")
            )
