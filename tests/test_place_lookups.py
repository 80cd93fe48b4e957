"""Test that place lookups avoid a full scan of the estimates table and the place index."""

from pathlib import Path

import duckdb
import pytest

from tests.builders import (
    write_input_table,
    make_estimate,
    make_df,
    make_lookup_request,
)
from tests.compare import assert_rows, collect_rows, count_scanned_rows
from townscope import cli
from townscope.operators import relational
from townscope.operators.relational import semi_join_keys, runtime_filter
from townscope.plans.browse import Release
from townscope.plans.place_index import PLACE_ESTIMATES, PlaceIndex
from townscope.sources.local import create_local_df
from townscope.tables import ESTIMATES, LOOKUP_REQUESTS, PLACE_KEY

NUM_ESTIMATES = 100_000


@pytest.fixture
def estimates(spark, configure, many_partitions):
    """Return unclustered estimates for 2,500 places in 5 states, 20 variables and 2 releases."""
    configure({"parquet.block.row.count.limit": "2000"})
    return spark.range(NUM_ESTIMATES).selectExpr(
        "id % 5 AS state_fips",
        "id % 2500 AS place_fips",
        "concat('G_', id div 2500 % 20) AS variable_id",
        "'G' AS group_id",
        "double(id) AS estimate",
        "'acs5' AS dataset_id",
        "id div 50000 AS year_id",
    )


def test_lookups_skip_row_groups_using_statistics_and_bloom_filters(
    spark, store, estimates
):
    store.replace(ESTIMATES, estimates)
    place_df = Release(store, "acs5", 1).estimates(state=2, place=1237)
    assert 0 < count_scanned_rows(place_df, ESTIMATES.name) <= 0.04 * NUM_ESTIMATES
    assert_rows(
        place_df.select("estimate"),
        [(float(n),) for n in range(51_237, NUM_ESTIMATES, 2500)],
    )

    lookup_keys = [(2, 1237), (2, 1237), (3, 1237), (None, 5)]
    keys_df = create_local_df(spark, lookup_keys, "state_fips long, place_fips long")
    joined_df = semi_join_keys(store.read(ESTIMATES), keys_df)
    assert 0 < count_scanned_rows(joined_df, ESTIMATES.name) <= 0.08 * NUM_ESTIMATES
    assert joined_df.count() == 40

    files = list(map(str, Path(store.root).rglob("*.parquet")))
    chunks_sql = "FROM parquet_metadata(?) WHERE path_in_schema = 'place_fips'"
    assert not duckdb.execute(
        f"{chunks_sql} AND bloom_filter_offset IS NULL", [files]
    ).fetchall()


def test_runtime_filter_handles_special_characters_and_many_keys(spark):
    names = ["it's", "back\\slash", "${spark.app.name}", "line\nbreak", "", "é😀"]
    rows = [(number, name) for number in range(600) for name in [*names, "unasked"]]
    df = create_local_df(spark, rows, "number long, name string")
    keys_df = df.where("name != 'unasked' AND number > 0")
    assert_rows(
        semi_join_keys(df, keys_df), [row for row in rows if row[0] and row[1] in names]
    )
    assert_rows(semi_join_keys(df, keys_df.limit(0)), [])


def make_place_estimates(spark, num_states: int, num_places: int, num_variables: int):
    """Build estimates that use the same place codes in every state."""
    return spark.range(num_states * num_places * num_variables).selectExpr(
        f"id div {num_places * num_variables} AS state_fips",
        f"id div {num_variables} % {num_places} AS place_fips",
        f"concat('G_', id % {num_variables}) AS variable_id",
        "'G' AS group_id",
        "double(id) AS estimate",
        "'acs5' AS dataset_id",
        "1L AS year_id",
    )


def test_composite_key_filter_skips_same_place_code_in_other_states(
    spark, store, configure
):
    configure({"parquet.block.row.count.limit": "100"})
    index_df = PlaceIndex(store).rebuild(make_place_estimates(spark, 20, 200, 10))
    lookup_keys = [(state, 10 * state + 3) for state in range(20)]
    keys_df = create_local_df(spark, lookup_keys, "state_fips long, place_fips long")
    composite_df, per_column_df = (
        semi_join_keys(index_df, keys_df, key) for key in (PLACE_KEY, ())
    )
    assert count_scanned_rows(per_column_df, PLACE_ESTIMATES.name) >= 0.9 * 40_000
    assert count_scanned_rows(composite_df, PLACE_ESTIMATES.name) <= 0.1 * 40_000
    assert_rows(
        composite_df.groupBy(*PLACE_KEY).count(),
        [(*place, 10) for place in lookup_keys],
    )


def test_large_table_scan_is_pruned_with_thousands_of_keys(
    spark, store, configure, monkeypatch
):
    configure({"parquet.block.row.count.limit": "2000"})
    index_df = PlaceIndex(store).rebuild(make_place_estimates(spark, 2, 50_000, 1))
    keys_df = spark.range(6000).selectExpr("id % 2 AS state_fips", "id AS place_fips")
    # Inflate the estimated row group count so the table is treated as large.
    monkeypatch.setattr(relational, "_ROW_GROUP_BYTES", 1)
    joined_df = semi_join_keys(index_df, keys_df, PLACE_KEY)
    assert count_scanned_rows(joined_df, PLACE_ESTIMATES.name) <= 0.2 * NUM_ESTIMATES
    assert_rows(
        joined_df.select(*PLACE_KEY), [(place % 2, place) for place in range(6000)]
    )


@pytest.mark.parametrize(
    "outers, limit, passing",
    [(50, 1, 3000), (50, 2, 2000), (50, 500, 50), (400, 500, 800)],
)
def test_runtime_filter_widens_when_value_lists_exceed_limit(
    spark, outers, limit, passing
):
    df = spark.range(3000).selectExpr("id div 3 AS outer", "string(id % 3) AS inner")
    lookup_keys = [*((n, str(n % 2)) for n in range(outers)), (None, "2"), (5, None)]
    keys_df = create_local_df(spark, lookup_keys, "outer long, inner string")
    filtered_rows = collect_rows(
        df.where(runtime_filter(keys_df, keys_df.columns, limit))
    )
    assert len(filtered_rows) == passing and set(filtered_rows) >= set(
        lookup_keys[:outers]
    )


def test_place_index_finds_existing_and_appended_rows(spark, store, estimates):
    index = PlaceIndex(store)
    index.rebuild(estimates.union(estimates))
    new_rows = [
        make_estimate(1237, name, -1, state_fips=2, year_id=1)
        for name in ("G_0", "H_0", "H_0")
    ]
    assert (
        index.append(
            make_df(spark, ESTIMATES, [*new_rows, make_estimate(None, "H_0", 1)])
        ).count()
        == 1
    )

    place_df = index.find(2, 1237)
    assert (
        0 < count_scanned_rows(place_df, PLACE_ESTIMATES.name) <= 0.05 * NUM_ESTIMATES
    )
    assert place_df.count() == 41
    assert_rows(index.find(2, 1237, group_id="H").select("estimate"), [(-1.0,)])
    assert_rows(
        index.find(2, 1237, "acs5", 1, "G", "G_0").select("estimate"), [(51_237.0,)]
    )

    request_states = [(1, 2), (1, 2), (2, 2), (3, 3), (4, None)]
    requests = [
        make_lookup_request(n, "estimates", state_fips=state, place_fips=1237)
        for n, state in request_states
    ]
    results_df = index.for_requests(make_df(spark, LOOKUP_REQUESTS, requests))
    summary_df = results_df.groupBy("state_fips", "n_requests", "group_id").count()
    assert_rows(summary_df, [(2, 2, "G", 40), (2, 2, "H", 1), (3, 1, None, 1)])


def test_cli_index_and_place_commands(spark, store, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    write_input_table(
        store.root,
        ESTIMATES,
        [make_estimate(7, "A_1E", 4242), make_estimate(7, "B_1E", 5353)],
    )
    cli.main(["index", "--store", store.root])
    capsys.readouterr()
    cli.main(["place", "1", "7", "--group", "A", "--store", store.root])
    output = capsys.readouterr().out
    assert "4242" in output and "5353" not in output
