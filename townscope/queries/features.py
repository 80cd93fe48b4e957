"""Queries that profile, preprocess and describe the place matrix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townscope.functions.numbers import is_infinite
from townscope.operators import profiles
from townscope.operators.features import FeatureMatrix
from townscope.operators.labels import with_descriptions
from townscope.plans.study import publish_readable_matrix
from townscope.queries.inputs import read_raw_features, read_wide_matrix, z_scores
from townscope.sources.store import Store
from townscope.tables import PLACE_KEY, PLACE_MATRIX, VARIABLES
from townscope.variables import FEATURE_SETS


def profile_irregular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, sentinel and infinite values in every column of the raw matrix."""
    return profiles.count_irregular_values(read_wide_matrix(spark, data_dir))


def irregular_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw matrix rows that contain an infinite value, in long format."""
    infinite_rows = profiles.rows_with_infinity(
        read_wide_matrix(spark, data_dir), PLACE_MATRIX.key
    )
    cells = FeatureMatrix.from_wide(infinite_rows, PLACE_MATRIX.key).melt()
    return cells.withColumn("is_infinite", is_infinite(F.col("value")))


def clean_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cells with irregular values zeroed and counts converted to per-capita rates."""
    rates = read_raw_features(spark, data_dir).clean().per_capita()
    return rates.melt().select(*PLACE_MATRIX.key, "feature", "value")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input in long format: z-scores of the cleaned, per-capita features."""
    return z_scores(spark, data_dir).melt("z").select(*PLACE_MATRIX.key, "feature", "z")


def select_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the z-scores of the study's seven themed feature sets."""
    return profiles.melt_feature_sets(z_scores(spark, data_dir), "z")


def melt_and_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every z-score with its variable's description and short label."""
    matrix = z_scores(spark, data_dir)
    variables = Store(spark, data_dir).read(VARIABLES)
    return with_descriptions(matrix.melt("z"), matrix.features, variables)


def relabel_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the matrix with readable column names; return each feature's label and name."""
    variables = Store(spark, data_dir).read(VARIABLES)
    return publish_readable_matrix(
        read_wide_matrix(spark, data_dir), variables, Store.scratch(spark)
    )


def state_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics, including exact quartiles, per state and z-scored feature."""
    return profiles.profile_by_group(z_scores(spark, data_dir))


def state_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five features on which each state's places differ most from the national mean."""
    matrix = z_scores(spark, data_dir)
    variables = Store(spark, data_dir).read(VARIABLES)
    return with_descriptions(
        profiles.top_features_by_group(matrix), matrix.features, variables
    )


def approx_state_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles per state and z-scored feature, using a quantile sketch."""
    profile = profiles.profile_by_group(z_scores(spark, data_dir), exact=False)
    return profile.select("state_fips", "feature", "n_places", *profiles.QUARTILES)


def pair_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return joint histograms for all feature pairs within the housing and education sets."""
    feature_sets = {name: FEATURE_SETS[name] for name in ("housing", "education")}
    columns = (
        feature.lower() for features in feature_sets.values() for feature in features
    )
    matrix = FeatureMatrix.from_wide(
        read_wide_matrix(spark, data_dir).select(*PLACE_KEY, *columns), PLACE_KEY
    )
    return profiles.pair_histograms(matrix.clean(), feature_sets)
