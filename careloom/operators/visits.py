"""Transform hospital admissions into ordered visits and per-subject visit sequences.

Subject and admission join keys include ``split``, so rows only match within the same split.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careloom.functions.codes import icd9_category
from careloom.operators.features import Vocabulary
from careloom.operators.joins import HOT_KEY_ROWS, find_hot_keys, join_size_aware
from careloom.operators.ordering import add_row_index, add_row_number
from careloom.sources.admissions import AdmissionTables, SequenceDataset

CategoryRule = Callable[[Column], Column]

BATCH_SIZE = 45

_SUBJECT_KEYS = ["subject_id", "split"]
_ADMISSION_KEYS = ["hadm_id", "split"]


def categorize_diagnoses(
    diagnoses: DataFrame, rule: CategoryRule = icd9_category
) -> DataFrame:
    """Drop diagnoses without a code and add the code's ``category``."""
    code = F.col("icd9_code")
    return diagnoses.filter(code.isNotNull()).withColumn("category", rule(code))


def build_first_seen_vocabulary(
    diagnoses: DataFrame, split: str = "train"
) -> Vocabulary:
    """Build a vocabulary from one split's categorised diagnoses, ordered by first ``row_id``."""
    category_stats = (
        diagnoses.filter(F.col("split") == split)
        .groupBy("category")
        .agg(F.min("row_id").alias("first_row_id"), F.count("*").alias("diagnoses"))
    )
    return Vocabulary(
        *add_row_index(category_stats, ["first_row_id", "category"], "feature_index")
    )


def collect_in_source_order(col_name: str) -> Column:
    """Collect a column's non-null values into an array in ``row_id`` order, keeping duplicates."""
    entry = F.when(F.col(col_name).isNotNull(), F.struct("row_id", col_name))
    return F.sort_array(F.collect_list(entry))[col_name]


def build_visits(
    admissions: DataFrame, diagnoses: DataFrame, codes: Column
) -> DataFrame:
    """Aggregate diagnoses into ``codes`` per admission and inner join them to ``admissions``."""
    return admissions.join(
        diagnoses.groupBy(_ADMISSION_KEYS).agg(codes.alias("codes")), _ADMISSION_KEYS
    )


def number_visits(
    visits: DataFrame, admissions: DataFrame, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Add a one-based ``visit_no`` per subject, ordered by admission time and then ID.

    Uses a window function unless ``admissions`` has a hot key: a subject too large for one task.
    """
    order_by = ["admittime", "hadm_id"]
    if find_hot_keys(admissions, _SUBJECT_KEYS, hot_key_rows):
        numbered = add_row_number(visits, _SUBJECT_KEYS, order_by, "visit_no")
        return numbered.withColumn("visit_no", F.col("visit_no").cast("int"))
    subject_window = Window.partitionBy(_SUBJECT_KEYS).orderBy(order_by)
    return visits.withColumn("visit_no", F.row_number().over(subject_window))


def _encode_visits(
    tables: AdmissionTables, rule: CategoryRule, codes: Column
) -> tuple[DataFrame, Vocabulary]:
    """Encode labelled subjects' visits and return them with the training vocabulary.

    ``codes`` is an aggregate over ``feature_index``. Out-of-vocabulary categories have a null
    index, but their visit is kept even if it has no codes left.
    """
    diagnoses = categorize_diagnoses(tables.admission_diagnoses, rule)
    vocabulary = build_first_seen_vocabulary(diagnoses)
    index_lookup = vocabulary.entries.select("category", "feature_index")
    encoded = join_size_aware(diagnoses, index_lookup, ["category"], "left")
    labels = tables.subject_mortality.withColumnRenamed("mortality", "label")
    # Neither side is an aggregate, so AQE can split a partition skewed by a catch-all subject ID.
    labelled = tables.admissions.join(labels, _SUBJECT_KEYS)
    return build_visits(labelled, encoded, codes), vocabulary


def build_sequence_dataset(
    tables: AdmissionTables, rule: CategoryRule = icd9_category
) -> SequenceDataset:
    """Build one row per labelled subject with their encoded ``visits`` in chronological order.

    This format requires a subject's full history in a single row. Operations that don't need it,
    such as `encode_multi_hot_visits`, keep one row per visit.
    """
    visits, vocabulary = _encode_visits(
        tables, rule, collect_in_source_order("feature_index")
    )
    sorted_visits = F.sort_array(
        F.collect_list(F.struct("admittime", "hadm_id", "codes"))
    )
    sequences = visits.groupBy(*_SUBJECT_KEYS, "label").agg(
        sorted_visits["codes"].alias("visits")
    )
    return SequenceDataset(sequences, vocabulary.entries)


def encode_multi_hot_visits(
    tables: AdmissionTables, rule: CategoryRule = icd9_category
) -> DataFrame:
    """Encode each visit as a sparse multi-hot vector with its ``width`` and ``active`` indices."""
    visits, vocabulary = _encode_visits(
        tables, rule, F.sort_array(F.collect_set("feature_index"))
    )
    return number_visits(visits, tables.admissions).select(
        "subject_id",
        "visit_no",
        "split",
        F.lit(vocabulary.width).alias("width"),
        F.col("codes").alias("active"),
    )


def decode_sequences(dataset: SequenceDataset) -> DataFrame:
    """Explode sequences into one row per visit code, with its position and category name."""
    exploded = (
        dataset.sequences.select(
            *_SUBJECT_KEYS, F.posexplode("visits").alias("visit", "codes")
        )
        .select(
            *_SUBJECT_KEYS,
            "visit",
            F.posexplode("codes").alias("entry", "feature_index"),
        )
        .withColumns({"visit_no": F.col("visit") + 1, "code_no": F.col("entry") + 1})
    )
    category_lookup = dataset.vocabulary.select("feature_index", "category")
    return join_size_aware(exploded, category_lookup, ["feature_index"]).select(
        "subject_id", "visit_no", "code_no", "split", "feature_index", "category"
    )


def sequence_profile(
    tables: AdmissionTables, rule: CategoryRule = icd9_category
) -> DataFrame:
    """Compute subject counts, visit counts and training vocabulary coverage per split."""
    visits, vocabulary = _encode_visits(tables, rule, F.collect_set("feature_index"))
    exploded = visits.select(
        *_SUBJECT_KEYS, F.posexplode_outer("codes").alias("entry", "feature_index")
    )
    is_empty = F.col("entry").isNull()
    return exploded.groupBy("split").agg(
        F.count_distinct("subject_id").alias("subjects"),
        F.count_if(is_empty | (F.col("entry") == 0)).alias("visits"),
        F.count_if(is_empty).alias("empty_visits"),
        F.count_distinct("feature_index").alias("features"),
        F.lit(vocabulary.width).alias("width"),
    )


def build_padded_batches(
    sequences: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Batch each split by subject ID, rank each batch longest first and pad with empty visits."""
    batched = add_row_number(
        sequences, ["split"], ["subject_id"], "position"
    ).withColumns(
        {
            "batch_no": F.expr(f"(position - 1) div {batch_size}"),
            "visit_count": F.size("visits"),
        }
    )
    batch_window = Window.partitionBy("split", "batch_no").orderBy(
        F.desc("visit_count"), "subject_id"
    )
    pad_length = F.first("visit_count").over(batch_window) - F.col("visit_count")
    padding = F.array_repeat(F.array().cast("array<int>"), pad_length)
    return batched.select(
        "subject_id",
        "split",
        "batch_no",
        (F.row_number().over(batch_window) - 1).alias("slot"),
        "label",
        "visit_count",
        F.concat("visits", padding).alias("padded_visits"),
    )
