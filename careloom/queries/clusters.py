"""PCA and clustering queries over members' filtered clinical features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.functions.numbers import array_literal
from careloom.functions.scores import first_argmax
from careloom.models import clustering, components
from careloom.models.clustering import CLUSTERS
from careloom.operators import purity
from careloom.operators.clinical import feature_vectors
from careloom.operators.phenotype import LABELS
from careloom.plans.phenotypes import (
    build_contingency_tables,
    build_labelled_clusters,
    sweep_clusterings,
)
from careloom.queries import inputs
from careloom.queries.outpatients import CLINICAL_FEATURE_VECTORS_SQL, listed_features
from careloom.queries.phenotypes import phenotype_labels
from careloom.sources.tables import read_table

STANDARDIZE_FEATURES_SQL = f"""
WITH cells AS (
    SELECT member_id, feature,
           coalesce(feature_values[list_position(feature_indices, feature)], 0) AS amount
    FROM (SELECT *, unnest(range(width)) AS feature FROM ({CLINICAL_FEATURE_VECTORS_SQL}))
),
moments AS (
    SELECT feature, avg(amount) AS mean, stddev_samp(amount) AS deviation,
           min(amount) = max(amount) AS is_constant
    FROM cells GROUP BY feature
)
SELECT member_id, list(if(is_constant, 0, (amount - mean) / deviation) ORDER BY feature) AS scaled
FROM cells JOIN moments USING (feature) GROUP BY member_id"""


def standardize_features(spark: SparkSession, warehouse: str) -> DataFrame:
    """Standardize each filtered feature to zero mean and unit variance across members."""
    return components.standardize(feature_vectors(listed_features(spark, warehouse)))


def _compute_pca_points(spark: SparkSession, warehouse: str) -> components.Points:
    return components.principal_components(
        feature_vectors(listed_features(spark, warehouse))
    )


def principal_components(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return member scores on the top ten principal components, with each component's variance."""
    points = _compute_pca_points(spark, warehouse)
    scores = points.shards.rows.select(
        "member_id", F.posexplode("point").alias("axis", "score")
    )
    return scores.select(
        "member_id",
        (F.col("axis") + 1).alias("component"),
        "score",
        F.get(array_literal(points.variances), "axis").alias("component_variance"),
    )


def kmeans_members(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each member's k-means cluster (k=3) and squared distance to its centroid."""
    points = _compute_pca_points(spark, warehouse)
    assignments = points.shards.rows.withColumn(
        "nearest", clustering.fit_kmeans(points).nearest()
    )
    return assignments.select(
        "member_id", "nearest.cluster", "nearest.squared_distance"
    )


def gaussian_mixture_members(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each member's GMM membership probabilities (k=3) and most likely cluster."""
    points = _compute_pca_points(spark, warehouse)
    (mixture,) = clustering.fit_mixtures(points, [clustering.fit_kmeans(points)])
    members = points.shards.rows.withColumn("probabilities", mixture.probabilities())
    cluster = first_argmax(F.col("probabilities")).alias("cluster")
    return members.select("member_id", cluster, "probabilities")


def cluster_class_distribution(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the distribution of case, control and unknown labels over k-means and GMM clusters."""
    features = listed_features(spark, warehouse)
    labels = phenotype_labels(spark, warehouse)
    tables = build_contingency_tables(
        build_labelled_clusters(features, labels, [CLUSTERS]), [CLUSTERS]
    )
    return purity.class_distribution(tables, LABELS, ["algorithm"])


def cluster_sweep(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compare purity across both algorithms, five values of k, and all versus filtered features."""
    return sweep_clusterings(
        inputs.read_clinical_records(spark, warehouse),
        read_table(spark, warehouse, "code_lists"),
        inputs.load_phenotype_rules(spark, warehouse),
    )
