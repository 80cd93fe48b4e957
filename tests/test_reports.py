"""Test the standard reports on five synthetic places, two of which share a name."""

import random
from itertools import product

import pytest

from tests.compare import assert_rows, collect_rows
from townscope.operators import reports
from townscope.sources.local import create_local_df
from townscope.variables import (
    MEDIAN_HOME_VALUE,
    MEDIAN_RENT,
    POPULATION,
    MISSING_VALUE_SENTINEL,
    build_variable_ids,
)

VARIABLES = (
    POPULATION,
    *build_variable_ids("B15003", (17, 21, 22)),
    MEDIAN_RENT,
    MEDIAN_HOME_VALUE,
)
PLACES = {
    (1, "Alpha", 100, "Ash"): (1000, 300, 50, 200, 900, 200_000),
    (1, "Alpha", 200, "Birch"): (500, 200, 25, 25, MISSING_VALUE_SENTINEL, 90_000),
    (1, "Alpha", 300, "Birch"): (100, 10, 0, 20, 700),
    (2, "Beta", 100, "Cedar"): (
        0,
        0,
        0,
        0,
        MISSING_VALUE_SENTINEL,
        MISSING_VALUE_SENTINEL,
    ),
    (11, "Gamma", 500, "Dale"): (2000, 400, 100, 900, 1500, 600_000),
}


def make_facts(spark, places: dict):
    return create_local_df(
        spark,
        [
            ("acs5", 1, None, *place, variable, float(value))
            for place, values in places.items()
            for variable, value in zip(VARIABLES, values)
        ],
        "dataset_id string, year_id long, county_fips long, state_fips long, state_name string,"
        " place_fips long, place_name string, variable_id string, estimate double",
    )


@pytest.fixture(scope="module")
def facts(spark):
    return make_facts(spark, PLACES)


def test_place_counts_and_population_totals_by_state(facts):
    assert collect_rows(reports.places_per_state(facts)) == [
        ("Alpha", 3),
        ("Beta", 1),
        ("Gamma", 1),
    ]
    totals = collect_rows(reports.population_by_state(facts))
    assert totals == [("Alpha", 1600), ("Beta", 0), ("Gamma", 2000)]


def test_degree_share_sorts_zero_population_state_last(facts):
    assert collect_rows(reports.degree_share_by_state(facts)) == [
        ("Gamma", 1000, 2000, 0.5),
        ("Alpha", 320, 1600, 0.2),
        ("Beta", 0, 0, None),
    ]
    assert (
        reports.degree_share_by_state(facts, "B15003_022E").first().bachelors_or_higher
        == 900
    )


def test_lowest_rents_sort_sentinels_first_and_join_duplicate_names(facts):
    assert collect_rows(reports.rent_and_home_value(facts, count=4)) == [
        ("Beta", "Cedar", MISSING_VALUE_SENTINEL, MISSING_VALUE_SENTINEL),
        ("Alpha", "Birch", MISSING_VALUE_SENTINEL, 90_000),
        ("Alpha", "Birch", 700, 90_000),
        ("Alpha", "Ash", 900, 200_000),
    ]


def test_highest_rents_joined_on_code(facts):
    valid_df = reports.filter_place_facts(facts, year_id=1, drop_negative=True)
    rents_df = reports.rent_and_home_value(
        valid_df, highest=True, on=reports.CODE_JOIN_KEY
    )
    assert [row.place_name for row in rents_df.collect()] == ["Dale", "Ash"]


@pytest.mark.parametrize("tile_rows", [1, 1024])
def test_high_school_share_join_fans_out_on_duplicate_names(facts, tile_rows):
    shares = collect_rows(
        reports.high_school_share_by_place(facts, tile_rows=tile_rows)
    )
    assert [row[-1] for row in shares] == [2.0, 0.4, 0.3, 0.2, 0.1, 0.02, 0.0]


def test_high_school_share_joined_on_code_separates_duplicate_names(facts):
    shares_df = reports.high_school_share_by_place(
        facts, reports.CODE_JOIN_KEY, with_names=True
    )
    birch_df = shares_df.where("place_name = 'Birch'").select(
        "hs_attainment_proportion"
    )
    assert_rows(birch_df, [(0.4,), (0.1,)])


def test_state_high_school_share_counts_each_fact_once_per_join_match(facts):
    assert collect_rows(reports.high_school_share_by_state(facts)) == [
        ("Beta", 0, 0, None),
        ("Gamma", 400, 2000, 0.2),
        ("Alpha", 720, 2200, 720 / 2200),
    ]


@pytest.mark.parametrize("spread", [3, 40, 1000])
def test_optimized_reports_match_naive_self_join_with_many_duplicate_names(
    spark, spread
):
    rng = random.Random(spread)
    places = {
        (1, "Alpha", code, rng.choice(["Hot", "Hot", "Rare", str(code), None])): [
            rng.randrange(spread) for _ in range(rng.choice([1, 5, 6, 6]))
        ]
        for code in range(200)
    }

    def join_on_name(left_index: int, right_index: int) -> list[tuple]:
        return [
            (a[left_index], b[right_index], name)
            for ((*_, name), a), ((*_, other_name), b) in product(
                places.items(), repeat=2
            )
            if name
            and name == other_name
            and left_index < len(a)
            and right_index < len(b)
        ]

    facts = make_facts(spark, places)
    lowest_rents = [
        ("Alpha", name, rent, home)
        for rent, home, name in sorted(join_on_name(4, 5))[:25]
    ]
    assert collect_rows(reports.rent_and_home_value(facts)) == lowest_rents
    populations, graduates, _ = zip(*join_on_name(0, 1))
    totals = (
        "Alpha",
        sum(graduates),
        sum(populations),
        sum(graduates) / sum(populations),
    )
    assert collect_rows(reports.high_school_share_by_state(facts)) == [totals]
