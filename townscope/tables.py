"""Declared schemas and keys of the stored tables.

A *release* is a dataset and a year. Stored rows reference their release by `RELEASE_ID_KEY`: the
dataset id and a foreign key to the year table. An *area* is a state with an optional county and an
optional place; county and place FIPS codes are unique only within their state.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
STRING_ARRAY = ArrayType(STRING)

MAX_TEXT_LENGTH = 255

RELEASE_KEY = ("dataset_id", "year")
RELEASE_ID_KEY = ("dataset_id", "year_id")
AREA_KEY = ("state_fips", "county_fips", "place_fips")
PLACE_KEY = ("state_fips", "place_fips")
COUNTY_KEY = ("state_fips", "county_fips")
NULLABLE_FIPS_COLUMNS = ("county_fips", "place_fips")

IS_PLACE_ROW = "place_fips IS NOT NULL"
IS_COUNTY_ROW = "county_fips IS NOT NULL AND place_fips IS NULL"

# A non-null hash shared by all rows of an area. The county is ignored for place rows.
AREA_HASH = "area_hash"
AREA_HASH_SQL = (
    "xxhash64(bigint(state_fips), coalesce(bigint(place_fips), ~bigint(county_fips)))"
)


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, columns and key. Columns are required unless listed as `optional`.

    A table without declared columns takes the schema of the data written to it. `has_copies` marks
    a table that may contain duplicate rows.

    The remaining fields control file layout. Rows with the same `cluster_by` values are colocated
    in a file. Files are sorted by `sort_by` and have Bloom filters on `bloom_by`, which enables
    data skipping on those columns. Alternatively, `bucket_by` maps names to SQL expressions that
    files are sorted by; the first is also the bucketing key, and `buckets` is the bucket count.
    `dealt` means the input is already partitioned by cluster or bucket, so it is written without
    a shuffle. `codec` overrides the session's compression codec.
    """

    name: str
    columns: Mapping[str, DataType] = field(default_factory=dict)
    key: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    bloom_by: tuple[str, ...] = ()
    bucket_by: Mapping[str, str] = field(default_factory=dict)
    buckets: int | None = None
    has_copies: bool = False
    dealt: bool = False
    codec: str | None = None

    @property
    def schema(self) -> StructType:
        """The columns as a Spark schema."""
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )


# A callable that reads a table into a DataFrame, such as `Store.read`.
TableReader = Callable[[Table], DataFrame]

RELEASE_ID_COLUMNS = {"dataset_id": STRING, "year_id": LONG}
RELEASE_COLUMNS = {"dataset_id": STRING, "year": INT}
AREA_COLUMNS = {"state_fips": LONG, "county_fips": LONG, "place_fips": LONG}

DATASETS = Table(
    "survey_datasets", {"id": STRING, "code": STRING, "frequency": STRING}, key=("id",)
)
YEARS = Table("survey_years", {"id": LONG, **RELEASE_COLUMNS}, key=("id",))
GROUPS = Table(
    "survey_groups",
    {"id": STRING, "description": STRING, "variables_count": INT, **RELEASE_ID_COLUMNS},
    key=("id", *RELEASE_ID_KEY),
)
VARIABLES = Table(
    "survey_variables",
    {"id": STRING, "description": STRING, "group_id": STRING, **RELEASE_ID_COLUMNS},
    key=("id", *RELEASE_ID_KEY),
)
STATES = Table(
    "geo_states",
    {"state_fips": LONG, "state_name": STRING, **RELEASE_ID_COLUMNS},
    key=("state_fips", *RELEASE_ID_KEY),
)
COUNTIES = Table(
    "geo_counties",
    {
        "county_fips": LONG,
        "county_name": STRING,
        "state_fips": LONG,
        **RELEASE_ID_COLUMNS,
    },
    key=("county_fips", "state_fips", *RELEASE_ID_KEY),
)
PLACES = Table(
    "geo_places",
    {
        "place_fips": LONG,
        "place_name": STRING,
        "state_fips": LONG,
        **RELEASE_ID_COLUMNS,
    },
    key=("place_fips", "state_fips", *RELEASE_ID_KEY),
)
AREA_TABLES = {"states": STATES, "counties": COUNTIES, "places": PLACES}
ESTIMATES = Table(
    "estimates",
    {
        "place_fips": LONG,
        "state_fips": LONG,
        "county_fips": LONG,
        "variable_id": STRING,
        "group_id": STRING,
        "estimate": DOUBLE,
        "margin_of_error": DOUBLE,
        **RELEASE_ID_COLUMNS,
    },
    key=("place_fips", "state_fips", "county_fips", "variable_id", *RELEASE_ID_KEY),
    optional=(*NULLABLE_FIPS_COLUMNS, "margin_of_error"),
    partition_by=("year_id",),
    cluster_by=AREA_KEY,
    sort_by=PLACE_KEY,
    bloom_by=("place_fips",),
    has_copies=True,
)
# The same table with each estimate's source response id, if one was recorded during ingestion.
ESTIMATES_WITH_LINEAGE = replace(
    ESTIMATES,
    columns={**ESTIMATES.columns, "response_id": LONG},
    optional=(*ESTIMATES.optional, "response_id"),
)
BASE_TABLES = (DATASETS, YEARS, GROUPS, VARIABLES, STATES, COUNTIES, PLACES, ESTIMATES)

INGEST_CHECKPOINTS = Table(
    "ingest_checkpoints",
    {
        **RELEASE_COLUMNS,
        "groups_ingested": BOOLEAN,
        "variables_ingested": BOOLEAN,
        "geography_ingested": BOOLEAN,
        "estimates_ingested": BOOLEAN,
    },
    key=RELEASE_KEY,
)

# One row per attempt to call the survey API. A null status indicates a timeout.
RESPONSES = Table(
    "api_responses",
    {
        "response_id": LONG,
        "call_id": LONG,
        "attempt": INT,
        "fetched_at": TIMESTAMP,
        "kind": STRING,
        **RELEASE_COLUMNS,
        "group_id": STRING,
        **AREA_COLUMNS,
        "variable_ids": STRING_ARRAY,
        "status": INT,
        "body": STRING,
    },
    key=("response_id",),
    optional=("year", "group_id", *AREA_KEY, "variable_ids", "status", "body"),
    has_copies=True,
)
REQUEST_COLUMNS = ("kind", *RELEASE_KEY, "group_id", *AREA_KEY, "variable_ids")

# One row per user request to the lookup routes.
LOOKUP_REQUESTS = Table(
    "lookup_requests",
    {
        "request_id": LONG,
        "requested_at": TIMESTAMP,
        "route": STRING,
        **RELEASE_COLUMNS,
        "group_id": STRING,
        "state_text": STRING,
        "area_name": STRING,
        **AREA_COLUMNS,
        "variable_ids": STRING_ARRAY,
        "code": STRING,
        "frequency": STRING,
    },
    key=("request_id",),
    optional=(
        *RELEASE_KEY,
        "group_id",
        "state_text",
        "area_name",
        *AREA_KEY,
        "variable_ids",
        "code",
        "frequency",
    ),
    has_copies=True,
)

# One row per place: its place and state FIPS codes, then one column per variable.
PLACE_MATRIX = Table("place_matrix", key=("place_fips", "state_fips"))
