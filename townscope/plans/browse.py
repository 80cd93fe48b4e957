"""Single lookups against a store. See `operators.lookups` for batch lookups."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townscope.operators.names import apply_collation
from townscope.operators.relational import select_where
from townscope.sources.store import Store
from townscope.tables import (
    COUNTIES,
    DATASETS,
    ESTIMATES,
    GROUPS,
    PLACES,
    STATES,
    VARIABLES,
    YEARS,
    Table,
)


def find_rows(store: Store, table: Table, **filters: object) -> DataFrame:
    """Return the rows matching the equality filters, ignoring any filter set to None."""
    active_filters = {
        name: value for name, value in filters.items() if value is not None
    }
    return select_where(store.read(table), active_filters, distinct=table.has_copies)


def find_datasets(store: Store, id_or_code: str) -> DataFrame:
    """Return the datasets matching an id such as `acs5` or a code such as `acs`."""
    return store.read(DATASETS).where(
        (F.col("id") == id_or_code) | (F.col("code") == id_or_code)
    )


def find_years(store: Store, dataset_id: str, year: int | None = None) -> DataFrame:
    """Return a dataset's years, optionally filtered to one year."""
    return find_rows(store, YEARS, dataset_id=dataset_id, year=year)


@dataclass(frozen=True)
class Release:
    """Lookups scoped to one release in a store. Filter arguments left as None are ignored.

    Names must match exactly unless a `collation` is given.
    """

    store: Store
    dataset_id: str
    year_id: int
    collation: str | None = None

    @classmethod
    def open(
        cls, store: Store, dataset_id: str, year: int, collation: str | None = None
    ) -> "Release":
        """Look up a release, raising `LookupError` if it is not registered."""
        row = find_years(store, dataset_id, year).first()
        if row is None:
            raise LookupError(f"{dataset_id} {year} is not registered")
        return cls(store, dataset_id, row.id, collation)

    def groups(self, group_id: str | None = None) -> DataFrame:
        """Return the release's groups, optionally filtered by id."""
        return self._find(GROUPS, id=group_id)

    def variables(
        self, group_id: str | None = None, variable_id: str | None = None
    ) -> DataFrame:
        """Return variables filtered by group and id."""
        return self._find(VARIABLES, group_id=group_id, id=variable_id)

    def states(self, state: int | None = None, name: str | None = None) -> DataFrame:
        """Return states filtered by FIPS code and name."""
        return self._named(self._find(STATES, state_fips=state), "state_name", name)

    def counties(
        self,
        state: int | None = None,
        county: int | None = None,
        name: str | None = None,
    ) -> DataFrame:
        """Return counties filtered by state, FIPS code and name."""
        counties_df = self._find(COUNTIES, state_fips=state, county_fips=county)
        return self._named(counties_df, "county_name", name)

    def places(
        self,
        state: int | None = None,
        place: int | None = None,
        name: str | None = None,
    ) -> DataFrame:
        """Return places filtered by state, FIPS code and name."""
        places_df = self._find(PLACES, state_fips=state, place_fips=place)
        return self._named(places_df, "place_name", name)

    def estimates(
        self,
        state: int | None = None,
        county: int | None = None,
        place: int | None = None,
        variables: Sequence[str] | None = None,
        group_id: str | None = None,
    ) -> DataFrame:
        """Return deduplicated estimates filtered by area, variables and group."""
        area_filters = {"state_fips": state, "county_fips": county, "place_fips": place}
        variable_ids = None if variables is None else list(variables)
        return self._find(
            ESTIMATES, **area_filters, variable_id=variable_ids, group_id=group_id
        )

    def _named(self, areas_df: DataFrame, column: str, name: str | None) -> DataFrame:
        return (
            areas_df
            if name is None
            else areas_df.where(apply_collation(column, self.collation) == name)
        )

    def _find(self, table: Table, **filters: object) -> DataFrame:
        release_filters = {"dataset_id": self.dataset_id, "year_id": self.year_id}
        return find_rows(self.store, table, **release_filters, **filters)
