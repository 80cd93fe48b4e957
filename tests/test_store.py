"""Test the table store: atomic writes, writable copies, inserts and updates."""

import pytest
from pyspark.sql import functions as F

from tests.builders import write_input_table, make_estimate, make_df
from tests.compare import assert_rows
from townscope.operators.relational import select_where
from townscope.plans import writes
from townscope.plans.browse import Release, find_datasets, find_years
from townscope.sources.folders import create_scratch_dir, get_shared_dir
from townscope.sources.sql import run_sql
from townscope.sources.store import Store
from townscope.tables import ESTIMATES
from townscope.variables import MEDIAN_INCOME, POPULATION


def values(store: Store):
    return store.read(ESTIMATES).select("year_id", "place_fips", "estimate")


def rows(spark, *estimates):
    records = [
        make_estimate(place, POPULATION, value, year_id=year)
        for year, place, value in estimates
    ]
    return make_df(spark, ESTIMATES, records)


def test_reading_missing_table(store):
    assert not store.has(ESTIMATES)
    assert store.read_or_empty(ESTIMATES).schema == ESTIMATES.schema
    with pytest.raises(FileNotFoundError):
        store.read(ESTIMATES)


def test_writes_apply_on_top_of_input_table_and_preserve_earlier_snapshots(
    spark, store
):
    write_input_table(
        store.root,
        ESTIMATES,
        [make_estimate(1, POPULATION, 10, year_id=year) for year in (1, 2)],
    )
    snapshot_df = values(store)
    store.append(ESTIMATES, rows(spark, (1, 2, 20), (2, 2, 20)))
    store.replace_where(ESTIMATES, rows(spark, (2, 3, 30)), [{"year_id": 2}])
    store.append(ESTIMATES, rows(spark, (2, 4, 40)))
    store.append(ESTIMATES, rows(spark))
    expected = [(1, 1, 10.0), (1, 2, 20.0), (2, 3, 30.0), (2, 4, 40.0)]
    assert_rows(values(store), expected)
    assert len(store.versions(ESTIMATES)) == 3

    store.compact(ESTIMATES)
    assert_rows(values(store), expected)
    assert len(store.versions(ESTIMATES)) == 1
    assert snapshot_df.count() == 2


def test_failed_write_leaves_table_unchanged(spark, store):
    store.replace(ESTIMATES, rows(spark, (1, 1, 10)))
    failing_df = store.read(ESTIMATES).withColumn(
        "estimate", F.raise_error(F.lit("disk full"))
    )
    with pytest.raises(Exception, match="disk full"):
        store.replace(ESTIMATES, failing_df)
    store.append(ESTIMATES, rows(spark, (1, 2, 20)))
    assert_rows(values(store), [(1, 1, 10.0), (1, 2, 20.0)])


def test_writable_copy_does_not_modify_base_store(spark, store):
    store.replace(ESTIMATES, rows(spark, (1, 1, 10)))
    store_copy = store.writable_copy()
    store_copy.append(ESTIMATES, rows(spark, (1, 2, 20)))
    assert (values(store).count(), values(store_copy).count()) == (1, 2)


def test_scratch_dir_is_under_shared_dir(spark):
    assert create_scratch_dir(spark, "test").startswith(get_shared_dir(spark))


def test_insert_if_absent_uses_null_safe_key_comparison(spark, store):
    writes.insert_if_absent(store, ESTIMATES, rows(spark, (1, None, 1), (1, 1, 1)))
    writes.insert_if_absent(
        store, ESTIMATES, rows(spark, (1, None, 2), (1, 0, 2), (1, 1, 2))
    )
    assert_rows(values(store), [(1, None, 1.0), (1, 0, 2.0), (1, 1, 1.0)])


def test_update_where_updates_all_duplicates_and_is_idempotent(spark, store):
    store.replace(
        ESTIMATES, rows(spark, (1, None, -1), (1, None, -1), (1, 2, -1), (2, None, 5))
    )
    update_args = (
        store,
        ESTIMATES,
        {"estimate": -1.0, "place_fips": None},
        {"estimate": 0},
    )
    assert writes.update_where(*update_args).count() == 2
    assert writes.update_where(*update_args).count() == 0
    writes.update_where(
        store, ESTIMATES, {"year_id": 2}, {"year_id": 3, "estimate": -1}
    )
    assert_rows(
        values(store), [(1, None, 0.0), (1, None, 0.0), (1, 2, -1.0), (3, None, -1.0)]
    )
    with pytest.raises(ValueError, match="unknown columns"):
        writes.update_where(store, ESTIMATES, {}, {"colour": 1})


def test_validate_and_insert_is_atomic(spark, odd_dir):
    store = Store(spark, odd_dir).writable_copy()
    valid_row = make_estimate(1, "X1_001E", 1, state_fips=777)
    invalid_rows = {
        "duplicate_key": make_estimate(2, POPULATION, 1, state_fips=777),
        "missing_place": make_estimate(99, "X1_001E", 1, state_fips=777),
    }
    for rule, row in invalid_rows.items():
        with pytest.raises(ValueError, match=rule):
            writes.validate_and_insert(
                store, ESTIMATES, make_df(spark, ESTIMATES, [valid_row, row])
            )
    assert not store.versions(ESTIMATES)
    assert (
        writes.validate_and_insert(
            store, ESTIMATES, make_df(spark, ESTIMATES, [valid_row])
        ).count()
        == 1
    )


def test_select_where_rejects_unknown_columns(spark):
    with pytest.raises(ValueError, match="colour"):
        select_where(rows(spark), {}, order_by=["colour"])


def test_sql_parameters_prevent_injection(spark, odd_dir):
    store = Store(spark, odd_dir)
    statement = "SELECT place_fips FROM geo_places WHERE place_name = :name"
    assert_rows(run_sql(store, statement, {"name": "Twin's"}), [(1,), (2,)])
    assert_rows(run_sql(store, statement, {"name": "x' OR '1' = '1"}), [])


def test_dataset_and_release_lookups(spark, odd_dir):
    store = Store(spark, odd_dir)
    assert [find_datasets(store, name).count() for name in ("acs", "acs5", "ACS")] == [
        2,
        1,
        0,
    ]
    assert find_years(store, "acs5").count() == 2
    with pytest.raises(LookupError):
        Release.open(store, "acs5", 1900)

    release = Release.open(store, "acs5", 2019)
    assert release.groups("X1").count() == 1
    assert release.variables("X1").count() == 132
    assert release.states(name="Odd").count() == 2
    assert release.counties(777).count() == 1
    assert release.places(777, name="Twin's").count() == 2
    estimates_df = release.estimates(
        777, place=1, variables=[POPULATION, MEDIAN_INCOME]
    )
    assert_rows(estimates_df.select("estimate"), [(40.0,), (100.0,), (80_000.0,)])
