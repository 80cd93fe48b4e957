"""Primary key, foreign key and length constraints on base tables, which Parquet does not enforce."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from townscope.operators.relational import (
    flag_matches,
    aggregate_for_skew_join,
    union_all,
)
from townscope.tables import (
    COUNTIES,
    DATASETS,
    ESTIMATES,
    GROUPS,
    MAX_TEXT_LENGTH,
    PLACES,
    RELEASE_KEY,
    RELEASE_ID_KEY,
    STATES,
    STRING,
    VARIABLES,
    YEARS,
    TableReader,
    Table,
)


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that `columns` reference a key of the parent `table`, unless any is null."""

    rule: str
    table: Table
    columns: tuple[str, ...]

    def keys(self, parent_df: DataFrame) -> DataFrame:
        """Select the parent's key columns, aliased to the child's column names."""
        column_pairs = zip(self.table.key, self.columns)
        return parent_df.selectExpr(*(f"{key} AS {name}" for key, name in column_pairs))


DATASET_FK = ForeignKey("missing_dataset", DATASETS, ("dataset_id",))
YEAR_FK = ForeignKey("missing_year", YEARS, ("year_id",))
GROUP_FK = ForeignKey("missing_group", GROUPS, ("group_id", *RELEASE_ID_KEY))
VARIABLE_FK = ForeignKey(
    "missing_variable", VARIABLES, ("variable_id", *RELEASE_ID_KEY)
)
STATE_FK = ForeignKey("missing_state", STATES, STATES.key)
PLACE_FK = ForeignKey("missing_place", PLACES, PLACES.key)

FOREIGN_KEYS: Mapping[Table, tuple[ForeignKey, ...]] = {
    YEARS: (DATASET_FK,),
    GROUPS: (DATASET_FK, YEAR_FK),
    VARIABLES: (DATASET_FK, YEAR_FK, GROUP_FK),
    STATES: (DATASET_FK, YEAR_FK),
    COUNTIES: (DATASET_FK, YEAR_FK),
    PLACES: (DATASET_FK, YEAR_FK),
    ESTIMATES: (DATASET_FK, YEAR_FK, GROUP_FK, VARIABLE_FK, STATE_FK, PLACE_FK),
}


def drop_orphans(
    df: DataFrame, foreign_keys: Iterable[ForeignKey], read_table: TableReader
) -> DataFrame:
    """Keep only the rows that have a matching parent row for every given foreign key."""
    for fk in foreign_keys:
        df = df.join(fk.keys(read_table(fk.table)), list(fk.columns), "semi")
    return df


def check_schema(table: Table, schema: StructType) -> None:
    """Raise `ValueError` if any of the table's columns is missing or mistyped in `schema`."""
    actual_types = {field.name: field.dataType.simpleString() for field in schema}
    errors = [
        f"{name} should be {dtype.simpleString()} but is {actual_types.get(name, 'absent')}"
        for name, dtype in table.columns.items()
        if actual_types.get(name) != dtype.simpleString()
    ]
    if errors:
        raise ValueError(f"{table.name}: {'; '.join(errors)}")


def find_violations(table: Table, df: DataFrame, read_table: TableReader) -> DataFrame:
    """Return `(table_name, rule, row_key, n_rows)` for each key and each constraint it violates.

    `read_table` loads the parent tables. All rules are checked in one pass and one aggregation by key.
    """
    string_cols = [name for name, dtype in table.columns.items() if dtype == STRING]
    required_cols = [name for name in table.columns if name not in table.optional]
    rules = {
        "too_long": " OR ".join(
            f"length({name}) > {MAX_TEXT_LENGTH}" for name in string_cols
        ),
        "missing_value": " OR ".join(f"{name} IS NULL" for name in required_cols),
    }
    if table is YEARS:
        duplicates = (
            df.groupBy(*RELEASE_KEY)
            .agg(F.count_distinct("id").alias("ids"))
            .where("ids > 1")
        )
        df = flag_matches(df, duplicates.select(*RELEASE_KEY), "shares_release")
        rules["duplicate_release"] = "shares_release"
    for fk in FOREIGN_KEYS.get(table, ()):
        match_col = f"in_{fk.table.name}"
        parent_keys = aggregate_for_skew_join(fk.keys(read_table(fk.table)), fk.columns)
        df = flag_matches(df, parent_keys, match_col)
        not_null_checks = (f"{name} IS NOT NULL" for name in fk.columns)
        rules[fk.rule] = " AND ".join([f"NOT {match_col}", *not_null_checks])

    flags_by_key = df.groupBy(*table.key).agg(
        F.count("*").alias("n_rows"),
        F.expr("count(*) > 1").alias("duplicate_key"),
        *(
            F.expr(f"bool_or({predicate})").alias(rule)
            for rule, predicate in rules.items()
        ),
    )
    rule_names = ["duplicate_key", *rules]
    violations_sql = ", ".join(f"if({rule}, '{rule}', NULL)" for rule in rule_names)
    key_parts_sql = ", ".join(f"coalesce(string({name}), '')" for name in table.key)
    return flags_by_key.where(" OR ".join(rule_names)).select(
        F.lit(table.name).alias("table_name"),
        F.expr(f"explode(array_compact(array({violations_sql})))").alias("rule"),
        F.expr(f"concat_ws('|', {key_parts_sql})").alias("row_key"),
        "n_rows",
    )


def find_all_violations(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the constraint violations in all given tables, including foreign keys between them."""
    return union_all(
        find_violations(table, df, tables.__getitem__) for table, df in tables.items()
    )
