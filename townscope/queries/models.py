"""Modelling queries on places: correlations, PCA, clustering, tiers and similarity search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townscope.functions.text import place_key
from townscope.models import moments, neighbours, sweeps, tiers
from townscope.models.components import PrincipalComponents, fit_pca
from townscope.models.plane import ProjectionModel
from townscope.models.regional import fit_pca_by_group
from townscope.operators.features import FeatureMatrix
from townscope.operators.star import select_reportable_place_rows
from townscope.plans.refresh import refresh_pipeline
from townscope.plans.study import run_study, tiers_from_warehouse
from townscope.plans.warehouse import write_matrix
from townscope.queries.inputs import (
    read_per_capita_features,
    read_raw_features,
    build_release_panel,
    read_response_log,
    read_wide_matrix,
    z_scores,
)
from townscope.sources.service import RecordedService
from townscope.sources.store import Store
from townscope.tables import (
    COUNTY_KEY,
    IS_COUNTY_ROW,
    ESTIMATES,
    PLACE_KEY,
    RELEASE_ID_KEY,
    VARIABLES,
    YEARS,
)


def _fit_pca(spark: SparkSession, data_dir: str) -> PrincipalComponents:
    return fit_pca(read_per_capita_features(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation of every pair of preprocessed features."""
    return moments.correlations(read_per_capita_features(spark, data_dir))


def top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all pairs of distinct features by absolute correlation."""
    return moments.rank_correlations(read_per_capita_features(spark, data_dir))


def pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every place onto the first ten principal components."""
    matrix = read_per_capita_features(spark, data_dir)
    return fit_pca(matrix).scores(matrix)


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance ratio of each of the first ten principal components."""
    return _fit_pca(spark, data_dir).variance_table(spark)


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feature's loadings on the first ten principal components."""
    return _fit_pca(spark, data_dir).loading_table(spark)


def top_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 features by loading for each of the first two principal components."""
    return _fit_pca(spark, data_dir).top_loadings(spark)


def place_misfits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's ten-component PCA reconstruction error and its worst-fit feature."""
    matrix = read_per_capita_features(spark, data_dir)
    return fit_pca(matrix).misfits(matrix)


def state_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a PCA on each state's places and return the loadings of the first two components."""
    loadings_df = fit_pca_by_group(
        read_per_capita_features(spark, data_dir), "state_fips"
    )
    return loadings_df.withColumnRenamed("n_rows", "n_places")


def panel_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadings on the first ten components for every variable of every release."""
    return fit_pca(build_release_panel(spark, data_dir)).loading_table(spark)


def panel_closest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most correlated features for every variable of every release."""
    return moments.top_correlated_features(build_release_panel(spark, data_dir))


def project_years_on_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the study's scaling and PCA model, then score every stored release."""
    model_store = Store.scratch(spark)
    ProjectionModel.fit(read_raw_features(spark, data_dir)).save(model_store)
    return ProjectionModel.load(model_store).score(
        Store(spark, data_dir).read(ESTIMATES)
    )


def kmeans_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroids of the three socioeconomic clusters, ordered by income."""
    with z_scores(spark, data_dir).cached() as matrix:
        clustering = tiers.fit_tiers(matrix)
    ordered_clustering = clustering.ordered_by(
        tiers.income_of(clustering.centres, matrix.features)
    )
    return tiers.centre_table(matrix, ordered_clustering)


def cluster_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's cluster and its first two principal component scores."""
    with z_scores(spark, data_dir).cached() as matrix:
        clustering = tiers.fit_tiers(matrix)
        pca = fit_pca(matrix, 2)
    key = place_key(F.col("place_fips"), F.col("state_fips")).alias("place_state_fips")
    projected_df = pca.project(matrix.vectors())
    return projected_df.select(
        *PLACE_KEY, key, "pc1", "pc2", clustering.cluster().alias("cluster")
    )


def elbow_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clusters and the within-cluster sum of squares for k from 1 to 10."""
    with z_scores(spark, data_dir).cached() as matrix:
        return sweeps.elbow_sweep(matrix)


def silhouette_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clusters and the exact mean silhouette score for k from 2 to 10."""
    with z_scores(spark, data_dir).cached() as matrix:
        return sweeps.silhouette_sweep(matrix)


def approx_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clusters and the approximate mean silhouette score for k from 2 to 10."""
    with z_scores(spark, data_dir).cached() as matrix:
        return sweeps.silhouette_sweep(matrix, exact=False)


def place_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's exact silhouette score in its tier and its nearest other tier."""
    with z_scores(spark, data_dir).cached() as matrix:
        return tiers.tier_silhouettes(matrix, tiers.fit_tiers(matrix))


def income_seeded_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign tiers with k-means initialized from median income terciles, with no random seed."""
    with z_scores(spark, data_dir).cached() as matrix:
        return tiers.income_seeded_tiers(matrix)


def tier_mobility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all releases together and return each place's current and previous-release tier."""
    return tiers.tier_mobility(*map(Store(spark, data_dir).read, (ESTIMATES, YEARS)))


def socioeconomic_tier_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full study on the wide matrix, then count and list places by state and tier."""
    variables = Store(spark, data_dir).read(VARIABLES)
    place_tiers = run_study(
        read_wide_matrix(spark, data_dir), variables, Store.scratch(spark)
    )
    return tiers.tier_counts(place_tiers, list_places=True)


def warehouse_to_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored estimates as a matrix and compute each place's tier from it."""
    store = Store(spark, data_dir)
    output = Store.scratch(spark)
    write_matrix(
        output, select_reportable_place_rows(store.read(ESTIMATES), store.read)
    )
    return tiers_from_warehouse(output, output)


def responses_to_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest, warehouse, reports and study from the response log; return each place's tier."""
    return refresh_pipeline(
        spark,
        Store.scratch(spark).root,
        RecordedService(read_response_log(spark, data_dir)),
    )


def similar_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each place's ten exact nearest neighbours nationwide."""
    return neighbours.exact_neighbours(z_scores(spark, data_dir))


def approx_similar_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours per place within its region of the feature space."""
    return neighbours.approximate_neighbours(z_scores(spark, data_dir))


def similar_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each county's ten exact nearest neighbours within its release."""
    county_estimates = Store(spark, data_dir).read(ESTIMATES).where(IS_COUNTY_ROW)
    county_matrix = FeatureMatrix.from_long(
        county_estimates, [*RELEASE_ID_KEY, *COUNTY_KEY]
    ).materialized()
    with county_matrix.clean().per_capita().standardize_within(
        RELEASE_ID_KEY
    ).cached() as matrix:
        return neighbours.exact_neighbours(matrix, within=RELEASE_ID_KEY)


def similar_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each state, rank all other states by the distance between their mean feature vectors."""
    ranked_df = neighbours.rank_similar_groups(z_scores(spark, data_dir), "state_fips")
    return ranked_df.select("state_fips", "other_state_fips", "position", "distance")
