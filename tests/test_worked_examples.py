"""Test queries on a tiny synthetic warehouse against hand-calculated results."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from careloom.queries import admissions, cohorts, features, outpatients, phenotypes
from careloom.session import small_table
from careloom.sources.tables import SCHEMAS
from tests.support import assert_rows_equal

EARLY = datetime(2020, 1, 1)
LATE = datetime(2020, 6, 1)

INPUT_TABLES = {
    "patient_events": [
        (1, "DIAG1", None, "2015-01-01", 1.0),
        (1, "DIAG1", None, "2015-03-01", None),
        (1, "LAB9", None, "2015-03-31", 4.0),
        (1, "LAB9", None, "2015-04-01", 5.0),
        *[(2, "DIAG1", None, "2017-01-01", 1.0)] * 3,
        (2, "DRUG2", None, "2017-02-01", 1.0),
        (2, "NOTE", None, "soon", 1.0),
    ],
    "mortality_events": [(1, date(2015, 3, 31), 1)],
    "code_lists": [
        ("feature_map", 0, "DIAG1"),
        ("feature_map", 1, "DRUG2"),
        ("type2_dx", 0, "250.00"),
        ("type1_drug", 0, "insulin"),
        ("type2_drug", 0, "metformin"),
        ("glucose_lab", 0, "Glucose"),
    ],
    "encounters": [(member, member, None) for member in "abcdg"],
    "encounter_diagnoses": [*((member, "250.00") for member in "abcd"), ("g", "250.9")],
    "medication_orders": [
        ("b", EARLY, "Insulin"),
        ("c", EARLY, "metformin"),
        ("c", LATE, "insulin"),
        ("d", EARLY, "metformin"),
        ("d", EARLY, "insulin"),
    ],
    "lab_results": [
        ("a", EARLY, "Glucose", "NEG"),
        ("e", EARLY, "Glucose", "109"),
        ("f", EARLY, "Glucose", "110"),
        ("g", EARLY, "Glucose", "90"),
    ],
    "subject_mortality": [(1, 1, "train"), (2, 0, "train"), (3, -1, "test")],
    "admissions": [
        (10, 1, EARLY, "train"),
        (20, 2, LATE, "train"),
        (21, 2, EARLY, "train"),
        (30, 3, EARLY, "test"),
    ],
    "admission_diagnoses": [
        (1, 10, "4019", "train"),
        (2, 20, "E8790", "train"),
        (3, 20, "4011", "train"),
        (4, 21, "E8791", "train"),
        (5, 30, "V3001", "test"),
    ],
}

EXPECTED_RESULTS = {
    cohorts.feature_profile: [
        ("DIAG", 5, 2, 1, 1, 0, 0, 0),
        ("DRUG", 1, 1, 1, 0, 0, 0, 0),
        ("LAB", 2, 1, 1, 0, 0, 2, 1),
        ("other", 1, 1, 1, 0, 1, 1, 1),
        ("all", 9, 2, 4, 1, 1, 3, 2),
    ],
    features.prediction_window_events: [
        (1, "DIAG1", date(2015, 3, 1), None, 0),
        (1, "LAB9", date(2015, 3, 31), 4.0, 30),
        (2, "DRUG2", date(2017, 2, 1), 1.0, 0),
    ],
    features.apply_fitted_scale: [(2, "DIAG1", 0, 1.5)],
    phenotypes.phenotype_funnel: [
        ("all", 7),
        ("type2_dx", 4),
        ("no_type1_drug", 1),
        ("no_type2_drug", 1),
        ("type2_drug_first", 1),
        ("glucose_tested", 3),
        ("never_abnormal", 2),
        ("control", 1),
        ("unknown", 3),
    ],
    outpatients.member_source_overlap: [
        (True, False, False, 1, 1 / 7),
        (True, False, True, 3, 3 / 7),
        (False, True, False, 2, 2 / 7),
        (True, True, False, 1, 1 / 7),
    ],
    admissions.decode_visit_sequences: [
        (1, 1, 1, "train", 0, "401"),
        (2, 1, 1, "train", 1, "E879"),
        (2, 2, 1, "train", 1, "E879"),
        (2, 2, 2, "train", 0, "401"),
    ],
    admissions.padded_visit_batches: [
        (2, "train", 0, 0, 0, 2, [[1], [1, 0]]),
        (1, "train", 0, 1, 1, 1, [[0], []]),
        (3, "test", 0, 0, -1, 1, [[]]),
    ],
    admissions.sequence_profile: [("train", 2, 3, 0, 2, 2), ("test", 1, 1, 1, 0, 2)],
}


@pytest.fixture(scope="module")
def tiny_warehouse(spark, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("tiny")
    for name, rows in INPUT_TABLES.items():
        table = small_table(spark, rows, SCHEMAS[name]).toArrow()
        pq.write_table(table, warehouse_dir / f"{name}.parquet")
    return str(warehouse_dir)


@pytest.mark.parametrize("query", EXPECTED_RESULTS, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, tiny_warehouse, query):
    assert_rows_equal(query(spark, tiny_warehouse), EXPECTED_RESULTS[query])
