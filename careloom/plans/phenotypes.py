"""Cluster members by clinical features and evaluate against rule-based phenotype labels."""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.functions.sampling import in_id_sample
from careloom.models.clustering import ALGORITHMS, CLUSTERS, cluster_kmeans_and_gmm
from careloom.models.components import principal_components
from careloom.operators import clinical, phenotype, purity
from careloom.operators.diabetes import TYPE2_DIABETES
from careloom.operators.phenotype import LABELS, PhenotypeRules
from careloom.session import (
    checkpoint_rows,
    run_concurrently,
    small_table,
    stage_to_parquet,
)
from careloom.sources import clinical as clinical_files
from careloom.sources.tables import SCHEMAS, save_table
from careloom.sources.text import write_lines

SWEEP_SIZES = (2, 3, 5, 10, 15)

_ALGORITHM_TITLES = {"kmeans": "K-Means", "gmm": "GMM"}


def load_rules(spark: SparkSession, rule_lists: str | None) -> PhenotypeRules:
    """Load rules from a Parquet table of code lists, defaulting to the type 2 diabetes rules."""
    if rule_lists is None:
        return TYPE2_DIABETES
    code_lists = spark.read.schema(SCHEMAS["code_lists"]).parquet(rule_lists)
    return PhenotypeRules.from_code_lists(code_lists)


def build_labelled_clusters(
    features: DataFrame,
    labels: DataFrame,
    k_values: Sequence[int],
    random_starts: int = 0,
) -> DataFrame:
    """Cluster members on their principal components, joining ``label`` only after fitting."""
    points = principal_components(clinical.feature_vectors(features))
    clusters = cluster_kmeans_and_gmm(points, k_values, random_starts=random_starts)
    return checkpoint_rows(clusters.join(labels, "member_id"))


def build_contingency_tables(clusters: DataFrame, k_values: Sequence[int]) -> DataFrame:
    """Compute label ``counts`` per algorithm, k and cluster, including empty clusters.

    ``clusters`` is the output of `build_labelled_clusters`.
    """
    runs = list(product(ALGORITHMS, k_values))
    assignment_structs = (
        F.struct(F.lit(name), F.lit(k), F.col(f"{name}_{k}").alias("cluster"))
        for name, k in runs
    )
    assignments = clusters.select(
        "label",
        F.inline(F.array(*assignment_structs)).alias("algorithm", "k", "cluster"),
    )
    all_clusters = small_table(
        clusters.sparkSession,
        ((name, k, cluster) for name, k in runs for cluster in range(k)),
        "algorithm string, k int, cluster int",
    )
    contingency = purity.contingency(assignments, LABELS, ["algorithm", "k"])
    return purity.with_empty_clusters(contingency, all_clusters, LABELS)


def _write_cluster_report(clusters: DataFrame, k: int, output: str) -> DataFrame:
    """Write purity metrics and the class distribution; return members with both purity scores."""
    tables = checkpoint_rows(build_contingency_tables(clusters, [k]))
    purities = dict(
        purity.purity(tables, ["algorithm"]).select("algorithm", "purity").collect()
    )
    lines = (
        [f"{title} Purity: {purities[name]}"]
        for name, title in _ALGORITHM_TITLES.items()
    )
    purity_report = small_table(clusters.sparkSession, lines, "line string").coalesce(1)
    write_lines(purity_report, f"{output}/purity_metrics.txt")
    distribution = purity.class_distribution(tables, LABELS, ["algorithm"])
    save_table(distribution, f"{output}/class_distribution")
    return clusters.select(
        "member_id",
        "label",
        *(F.col(f"{name}_{k}").alias(f"{name}_cluster") for name in ALGORITHMS),
        *(
            F.lit(purities[name]).cast("double").alias(f"{name}_purity")
            for name in ALGORITHMS
        ),
    )


def phenotype_clustering(
    spark: SparkSession,
    source: str,
    output: str,
    k: int = CLUSTERS,
    rule_lists: str | None = None,
    fold_case: bool = True,
    random_starts: int = 0,
    multi_line: bool = False,
) -> DataFrame:
    """Label members by diabetes rules, cluster them with k-means and GMM, and write purity metrics.

    ``source`` contains the four clinical CSV files under ``raw`` and the filter lists under
    ``external``. If ``fold_case`` is false, only lowercase names can match the lists. The GMM is
    initialized from the k-means centroids. ``random_starts`` adds that many random initializations,
    and the one with the highest likelihood overall is used.
    """
    rules = load_rules(spark, rule_lists)
    tables = clinical_files.read_clinical_files(spark, source, multi_line)
    records = stage_to_parquet(clinical.clinical_records(tables))
    filter_lists = clinical_files.read_filter_lists(spark, source)
    filtered = clinical.listed_records(records, filter_lists, fold_case)
    labels = phenotype.labels(phenotype.build_member_evidence(records, rules), rules)
    clusters = build_labelled_clusters(
        clinical.clinical_features(filtered), labels, [k], random_starts
    )
    return _write_cluster_report(clusters, k, output)


def tuple_clustering(
    spark: SparkSession,
    labels: str,
    features: str,
    output: str,
    k: int = CLUSTERS,
    one_in: int = 17,
) -> DataFrame:
    """Cluster a deterministic sample of members from label and feature tuple files.

    Writes the purity metrics. Multiple values for the same member and feature are averaged.
    """
    in_sample = in_id_sample(F.col("member_id"), one_in)
    feature_values = checkpoint_rows(
        clinical_files.read_feature_tuples(spark, features)
        .filter(in_sample)
        .dropna()
        .groupBy("member_id", "feature_name")
        .agg(F.avg("feature_value").alias("feature_value"))
    )
    sampled_labels = clinical_files.read_label_tuples(spark, labels).filter(in_sample)
    members = _write_cluster_report(
        build_labelled_clusters(feature_values, sampled_labels, [k]), k, output
    )
    counts = feature_values.groupBy("member_id").agg(
        F.count("*").cast("int").alias("feature_count")
    )
    return members.join(counts, "member_id").select(
        "member_id", "label", "feature_count", *members.columns[2:]
    )


def sweep_clusterings(
    records: DataFrame,
    filter_lists: DataFrame,
    rules: PhenotypeRules,
    k_values: Sequence[int] = SWEEP_SIZES,
) -> DataFrame:
    """Compute the contingency table and purity per feature set, algorithm and k.

    The feature sets are 'all' and 'filtered'.
    """
    records = stage_to_parquet(records)
    labels = checkpoint_rows(
        phenotype.labels(phenotype.build_member_evidence(records, rules), rules)
    )
    feature_sets = {
        "all": records,
        "filtered": clinical.listed_records(records, filter_lists),
    }

    def evaluate_feature_set(name: str) -> DataFrame:
        clusters = build_labelled_clusters(
            clinical.clinical_features(feature_sets[name]), labels, k_values
        )
        return build_contingency_tables(clusters, k_values).withColumn(
            "feature_set", F.lit(name)
        )

    tables = run_concurrently(
        records.sparkSession,
        (partial(evaluate_feature_set, name) for name in feature_sets),
    )
    member_count, overall_purity = purity.purity_aggregates()
    counts_by_cluster = F.sort_array(F.collect_list(F.struct("cluster", "counts")))[
        "counts"
    ]
    return (
        reduce(DataFrame.union, tables)
        .groupBy("feature_set", "algorithm", "k")
        .agg(member_count, counts_by_cluster.alias("contingency"), overall_purity)
    )


def cluster_sweep(
    spark: SparkSession, source: str, output: str, rule_lists: str | None = None
) -> DataFrame:
    """Compare purity across algorithms, values of k, and all versus filtered features."""
    records = clinical.clinical_records(
        clinical_files.read_clinical_files(spark, source)
    )
    filter_lists = clinical_files.read_filter_lists(spark, source)
    sweep = sweep_clusterings(records, filter_lists, load_rules(spark, rule_lists))
    return save_table(sweep, f"{output}/cluster_sweep")
