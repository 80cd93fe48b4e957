"""Shared readers that load the logs and place matrix from a data directory for built-in queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townscope.operators.features import FeatureMatrix
from townscope.operators.relational import spread
from townscope.operators.releases import with_year
from townscope.sources.store import Store
from townscope.tables import (
    ESTIMATES,
    PLACE_KEY,
    PLACE_MATRIX,
    IS_PLACE_ROW,
    RELEASE_KEY,
    RESPONSES,
    YEARS,
)


def read_response_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the survey API response log."""
    return Store(spark, data_dir).read(RESPONSES)


def read_repartitioned_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the response log and repartition it across all cores for decode-heavy jobs."""
    return spread(read_response_log(spark, data_dir))


def read_wide_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw place matrix in wide format."""
    return Store(spark, data_dir).read(PLACE_MATRIX)


def read_raw_features(spark: SparkSession, data_dir: str) -> FeatureMatrix:
    """Read the raw place matrix as a `FeatureMatrix`."""
    return FeatureMatrix.from_wide(read_wide_matrix(spark, data_dir), PLACE_KEY)


def read_per_capita_features(spark: SparkSession, data_dir: str) -> FeatureMatrix:
    """Return cleaned, per-capita place features for models that apply their own scaling."""
    return read_raw_features(spark, data_dir).clean().per_capita()


def build_release_panel(spark: SparkSession, data_dir: str) -> FeatureMatrix:
    """Build a place matrix with one `<variable> <dataset> <year>` feature per variable and release.

    Missing estimates and negative sentinel values are treated as 0.
    """
    store = Store(spark, data_dir)
    valid_df = store.read(ESTIMATES).where(f"{IS_PLACE_ROW} AND estimate >= 0")
    with_year_df = with_year(valid_df, store.read(YEARS))
    long_df = with_year_df.withColumn(
        "variable_id", F.concat_ws(" ", "variable_id", *RELEASE_KEY)
    )
    return FeatureMatrix.from_long(long_df, PLACE_KEY).materialized().clean()


def z_scores(spark: SparkSession, data_dir: str) -> FeatureMatrix:
    """Return cleaned, per-capita place features standardized to z-scores."""
    return read_raw_features(spark, data_dir).z_scores()
