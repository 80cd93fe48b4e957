"""Comparisons between areas and between releases, straight from the long estimate table.

Unlike the standard reports, these match areas by code, keep releases apart, and use only *usable*
figures: negative estimates are the service's codes for a missing value.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from townscope.functions.columns import array_literal, first_matching_label
from townscope.operators.numbering import rank_descending
from townscope.operators.relational import top_per_key, union_all
from townscope.operators.releases import with_year
from townscope.operators.star import DIMENSIONS, Dimension
from townscope.tables import (
    AREA_KEY,
    AREA_COLUMNS,
    COUNTIES,
    COUNTY_KEY,
    IS_COUNTY_ROW,
    DOUBLE,
    ESTIMATES,
    PLACE_KEY,
    IS_PLACE_ROW,
    PLACES,
    RELEASE_COLUMNS,
    RELEASE_ID_KEY,
    STATES,
    STRING,
    YEARS,
    TableReader,
)
from townscope.variables import (
    DEGREE_VARIABLES,
    HIGH_SCHOOL_GRADUATES,
    MEDIAN_HOME_VALUE,
    MEDIAN_INCOME,
    MEDIAN_RENT,
    BELOW_POVERTY_LEVEL,
    POPULATION,
    MISSING_VALUE_SENTINEL,
)

# Laid out like the estimates, so that a display finds one place's figures without a scan.
CURRENT_FIGURES = replace(
    ESTIMATES,
    name="current_figures",
    columns={
        **AREA_COLUMNS,
        "variable_id": STRING,
        **RELEASE_COLUMNS,
        "estimate": DOUBLE,
        "margin_of_error": DOUBLE,
    },
    key=(*AREA_KEY, "variable_id"),
    partition_by=(),
    has_copies=False,
)


def _filter_valid_estimates(
    estimates: DataFrame, variables: Sequence[str]
) -> DataFrame:
    return estimates.where(
        F.col("variable_id").isin(*variables) & (F.col("estimate") >= 0)
    )


def _estimate_for(*variables: str) -> Column:
    return F.when(F.col("variable_id").isin(*variables), F.col("estimate"))


def most_expensive_counties(
    estimates: DataFrame, counties: DataFrame, count: int = 25
) -> DataFrame:
    """Return each release's counties with the highest median rent, then home value."""
    rent = "median_gross_rent"
    home = "median_home_value"
    costs = (
        _filter_valid_estimates(
            estimates.where(IS_COUNTY_ROW), [MEDIAN_RENT, MEDIAN_HOME_VALUE]
        )
        .groupBy(*RELEASE_ID_KEY, *COUNTY_KEY)
        .agg(
            F.max(_estimate_for(MEDIAN_RENT)).alias(rent),
            F.max(_estimate_for(MEDIAN_HOME_VALUE)).alias(home),
        )
        .dropna(subset=[rent, home])
    )
    top = top_per_key(
        costs, RELEASE_ID_KEY, [F.desc(rent), F.desc(home), *COUNTY_KEY], count
    )
    named = top.join(counties, list(COUNTIES.key), "left")
    return named.select(
        *RELEASE_ID_KEY, "position", *COUNTY_KEY, "county_name", rent, home
    )


def counties_per_state(estimates: DataFrame, states: DataFrame) -> DataFrame:
    """Count, for every state of every release, the counties and the places that have figures."""
    counts = (
        estimates.selectExpr(
            *RELEASE_ID_KEY,
            *PLACE_KEY,
            f"if({IS_COUNTY_ROW}, county_fips, NULL) AS county_fips",
        )
        .distinct()
        .groupBy(*STATES.key)
        .agg(
            F.count("county_fips").alias("n_counties"),
            F.count("place_fips").alias("n_places"),
        )
    )
    counted = states.join(counts, list(STATES.key), "left").fillna(0)
    return counted.select(
        *RELEASE_ID_KEY, "state_fips", "state_name", "n_counties", "n_places"
    )


def lowest_high_school_shares(
    estimates: DataFrame, places: DataFrame, count: int = 25
) -> DataFrame:
    """Return each release's inhabited places with the lowest share of high-school graduates."""
    shares = (
        _filter_valid_estimates(
            estimates.where(IS_PLACE_ROW), [POPULATION, HIGH_SCHOOL_GRADUATES]
        )
        .groupBy(*RELEASE_ID_KEY, *PLACE_KEY)
        .agg(
            F.max(_estimate_for(POPULATION)).alias("population"),
            F.max(_estimate_for(HIGH_SCHOOL_GRADUATES)).alias("graduates"),
        )
        .withColumn("hs_share", F.try_divide("graduates", "population"))
        .where("hs_share IS NOT NULL")
    )
    lowest = top_per_key(shares, RELEASE_ID_KEY, ["hs_share", *PLACE_KEY], count)
    named = lowest.join(places, list(PLACES.key), "left")
    return named.select(
        *RELEASE_ID_KEY, "position", *PLACE_KEY, "place_name", "population", "hs_share"
    )


def area_statistics(estimates: DataFrame) -> DataFrame:
    """Return population and shares of graduates, degree holders and the poor for every area.

    Places and counties need a population figure. A state adds up its places, never its counties.
    """
    counted = {
        "hs_share": (HIGH_SCHOOL_GRADUATES,),
        "degree_share": DEGREE_VARIABLES,
        "poverty_share": (BELOW_POVERTY_LEVEL,),
    }
    variables = [POPULATION, *(name for names in counted.values() for name in names)]
    level = F.when(F.expr(IS_PLACE_ROW), "place").otherwise("county").alias("level")
    areas = (
        _filter_valid_estimates(
            estimates.where(f"{IS_PLACE_ROW} OR {IS_COUNTY_ROW}"), variables
        )
        .select(*ESTIMATES.key, "estimate")
        .distinct()
        .groupBy(
            *RELEASE_ID_KEY,
            level,
            "state_fips",
            F.coalesce("place_fips", "county_fips").alias("fips"),
        )
        .agg(
            F.sum(_estimate_for(POPULATION)).alias("population"),
            *(
                F.sum(_estimate_for(*ids).otherwise(0.0)).alias(name)
                for name, ids in counted.items()
            ),
        )
        .where("population IS NOT NULL")
    )
    # A place is counted twice, as itself and in its state, so one more grouping gives all levels.
    own = "struct(level, fips)"
    state = "struct('state' AS level, state_fips AS fips)"
    targets = f"inline(if(level = 'place', array({own}, {state}), array({own})))"
    return (
        areas.selectExpr(*RELEASE_ID_KEY, "state_fips", "population", *counted, targets)
        .groupBy(*RELEASE_ID_KEY, "level", "state_fips", "fips")
        .agg(
            F.sum("population").alias("population"),
            *(
                F.try_divide(F.sum(name), F.sum("population")).alias(name)
                for name in counted
            ),
        )
    )


def rank_places(
    estimates: DataFrame,
    variables: Sequence[str] = (MEDIAN_INCOME, MEDIAN_RENT, MEDIAN_HOME_VALUE),
) -> DataFrame:
    """Rank every place in its state and in the nation on some variables. Ties share a rank."""
    key = [*RELEASE_ID_KEY, "variable_id", *PLACE_KEY]
    figures = (
        _filter_valid_estimates(estimates.where(IS_PLACE_ROW), variables)
        .groupBy(*key)
        .agg(F.max("estimate").alias("estimate"))
    )
    # Each figure enters two peer groups, so that one distributed sort yields both ranks.
    entered = figures.selectExpr(
        "*", "stack(2, false, state_fips, true, 0L) AS (national, peer_state)"
    )
    peers = ["peer_state", "national", *RELEASE_ID_KEY, "variable_id"]
    ranked = rank_descending(entered, peers, "estimate", PLACE_KEY, share_ties=True)
    return ranked.groupBy(*key, "estimate").agg(
        F.expr("max(rank) FILTER (WHERE NOT national)").alias("state_rank"),
        F.expr("max(group_size) FILTER (WHERE NOT national)").alias("state_places"),
        F.expr("max(rank) FILTER (WHERE national)").alias("national_rank"),
        F.expr("max(group_size) FILTER (WHERE national)").alias("national_places"),
    )


def sample_places_by_population(estimates: DataFrame, count: int = 35) -> DataFrame:
    """Pick the `count` largest, middle and smallest places of each release by population."""
    populations = (
        _filter_valid_estimates(estimates.where(IS_PLACE_ROW), [POPULATION])
        .groupBy(*RELEASE_ID_KEY, *PLACE_KEY)
        .agg(F.max("estimate").alias("population"))
    )
    rank, places = F.col("rank"), F.col("group_size")
    first_middle = F.ceil(places / 2) - (count - 1) // 2
    classes = F.array(
        F.when(rank <= count, "largest"),
        F.when(rank.between(first_middle, first_middle + count - 1), "middle"),
        F.when(rank > places - count, "smallest"),
    )
    return rank_descending(populations, RELEASE_ID_KEY, "population", PLACE_KEY).select(
        *RELEASE_ID_KEY,
        F.explode(F.array_compact(classes)).alias("size_class"),
        rank.alias("size_rank"),
        *PLACE_KEY,
        "population",
    )


def year_over_year_change(estimates: DataFrame, years: DataFrame) -> DataFrame:
    """Compare each figure with the latest earlier usable one of its dataset, area and variable.

    A series is folded into one row with a slot per registered year, so one grouping both removes
    repeats and lines up the years, where a window would need a second shuffle and a sort.
    """
    series = ["dataset_id", *AREA_KEY, "variable_id"]
    registered = sorted({row.year for row in years.select("year").collect()})
    slots = ", ".join(f"max(if(year = {year}, estimate, NULL))" for year in registered)
    history = F.arrays_zip(
        array_literal(registered, "int").alias("year"),
        F.col("slots").cast("array<double>").alias("estimate"),
    )
    return (
        with_year(estimates.where("estimate >= 0"), years)
        .groupBy(*series)
        .agg(F.expr(f"array({slots})").alias("slots"))
        .withColumn(
            "history", F.filter(history, lambda entry: entry["estimate"].isNotNull())
        )
        .selectExpr(
            "*", "posexplode(slice(history, 2, size(history))) AS (earlier, entry)"
        )
        .selectExpr(
            *series,
            "entry.year",
            "history[earlier].year AS previous_year",
            "entry.estimate",
            "history[earlier].estimate AS previous_estimate",
        )
        .withColumn("change", F.col("estimate") - F.col("previous_estimate"))
        .withColumn("relative_change", F.try_divide("change", "previous_estimate"))
    )


def dimension_changes(
    read: TableReader,
    dimensions: Sequence[str] = ("variable", "state", "county", "place"),
) -> DataFrame:
    """List the members that were added, removed or renamed from one release to the next.

    A release is compared with the latest earlier one of its dataset that has rows in the dimension.
    """

    def members_of(dimension: Dimension) -> DataFrame:
        source = dimension.source
        return read(source).selectExpr(
            f"'{dimension.name}' AS dimension",
            *RELEASE_ID_KEY,
            (
                "state_fips"
                if "state_fips" in source.columns
                else "bigint(NULL) AS state_fips"
            ),
            f"string({source.key[0]}) AS member",
            f"{dimension.label} AS text",
        )

    members = with_year(
        union_all(members_of(DIMENSIONS[name]) for name in dimensions), read(YEARS)
    )
    series = ["dimension", "dataset_id"]
    by_year = Window.partitionBy(*series).orderBy("year")
    # Each step between two releases needs the members of both: one row per step and side.
    sides = (
        members.select(*series, "year")
        .distinct()
        .withColumn("previous_year", F.lag("year").over(by_year))
        .where("previous_year IS NOT NULL")
        .withColumn("side", F.explode(F.array("year", "previous_year")))
    )
    key = [*series, "year", "previous_year", "state_fips", "member"]
    compared = (
        members.withColumnRenamed("year", "side")
        .join(sides, [*series, "side"])
        .groupBy(*key)
        .agg(
            F.expr("max(text) FILTER (WHERE side = previous_year)").alias("old_text"),
            F.expr("max(text) FILTER (WHERE side = year)").alias("new_text"),
        )
    )
    old, new = F.col("old_text"), F.col("new_text")
    change = first_matching_label(
        {"added": old.isNull(), "removed": new.isNull()}, "renamed"
    )
    return compared.where(~old.eqNullSafe(new)).select(
        *key, change.alias("change"), old, new
    )


def variable_coverage(estimates: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimate from a sketch how many places have a usable figure, per release and variable."""
    usable_place = F.when(F.col("estimate") >= 0, F.xxhash64(*PLACE_KEY))
    return (
        estimates.where(IS_PLACE_ROW)
        .groupBy(*RELEASE_ID_KEY, "variable_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("estimate") == MISSING_VALUE_SENTINEL).alias(
                "n_sentinel_rows"
            ),
            F.approx_count_distinct(usable_place, relative_error).alias(
                "usable_places"
            ),
        )
    )


def current_figures(
    estimates: DataFrame, years: DataFrame, datasets: Sequence[str] = ("acs1", "acs5")
) -> DataFrame:
    """Merge surveys into each area's most recent usable figure for every variable.

    A figure is usable if it is not negative and its release is registered, so an older one stands
    where a newer release has none. Within a year, the later of `datasets` wins: by default the
    five-year survey, which is more precise. The margin of error is the chosen figure's own.
    """
    ranked = array_literal(datasets, "string")
    offered = estimates.where(
        F.col("dataset_id").isin(*datasets) & (F.col("estimate") >= 0)
    )
    # One number for year and dataset keeps the choice in a hash aggregate.
    standing = F.array_position(ranked, F.col("dataset_id")) - 1
    recency = F.col("year").cast("long") * len(datasets) + standing
    own = "year", "estimate", "margin_of_error"
    chosen = (F.max_by(name, recency).alias(name) for name in own)
    dataset = ranked[F.pmod(F.max(recency), len(datasets)).cast("int")].alias(
        "dataset_id"
    )
    return (
        with_year(offered, years)
        .groupBy(*AREA_KEY, "variable_id")
        .agg(dataset, *chosen)
    )
