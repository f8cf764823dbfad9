"""End-to-end CLI tests for modelling jobs. All members, admissions and signals are synthetic."""

import numpy as np
import pytest

from careloom.cli import main
from tests.support import assert_rows_equal, read_part_files


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes input files and runs a command (``@`` is their directory)."""

    def run_job(command, files):
        for name, lines in files.items():
            (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
        main(f"{command} --output @/out".replace("@", str(tmp_path)).split())
        return lambda table_name: spark.read.parquet(str(tmp_path / "out" / table_name))

    return run_job


def test_phenotype_clustering_recovers_from_interrupted_run(run, tmp_path):
    files = {
        "raw/encounter_INPUT.csv": [
            "Member_ID,Encounter_ID,Encounter_DateTime",
            "a,1,",
            "b,2,",
        ],
        "raw/encounter_dx_INPUT.csv": [
            "Encounter_ID,Code_ID",
            "1,250.00",
            "2,250.00",
            "2,0389",
        ],
        "raw/lab_results_INPUT.csv": [
            "Member_ID,Date_Resulted,Result_Name,Numeric_Result",
            'c,,"Glucose, Serum",90',
            'd,,"Glucose, Serum",91',
        ],
        "raw/medication_orders_INPUT.csv": [
            "Member_ID,Order_Date,Drug_Name",
            "e,,Aspirin",
        ],
        "external/icd9_filter.txt": ["250.00"],
        "external/lab_filter.txt": ["glucose, serum"],
        "external/med_filter.txt": ["ASPIRIN"],
        "out/purity_metrics.txt/part-00000": ["K-Means Pur"],
    }
    run("phenotype-clustering --source @", files)
    (part_file,) = (tmp_path / "out/purity_metrics.txt").glob("part-*")
    assert part_file.read_text() == "K-Means Purity: 1.0\nGMM Purity: 1.0\n"


def test_tuple_clustering_samples_one_in_17_members(run):
    labels = {
        "000000017-01": 1,
        "000000034-01": 1,
        "000000051-01": 2,
        "000000052-01": 3,
    }
    files = {
        "labels": [f"{member}\t{label}" for member, label in labels.items()],
        "features": [
            f"{member}\tsign {label}\t1.0" for member, label in labels.items()
        ],
    }
    read_output = run(
        "tuple-clustering --labels @/labels --features @/features --k 2", files
    )
    distribution = read_output("class_distribution").where(
        "algorithm = 'kmeans' AND members > 0"
    )
    assert_rows_equal(
        distribution.select("label", "members", "share"), [(1, 2, 1.0), (2, 1, 1.0)]
    )


def test_visit_sequences_are_partitioned_by_split(run):
    admissions_header = "HADM_ID,SUBJECT_ID,ADMITTIME"
    diagnoses_header = "ROW_ID,HADM_ID,ICD9_CODE"
    files = {
        "in/train/ADMISSIONS.csv": [
            admissions_header,
            "1,7,2020-02-01 00:00:00",
            "2,7,2020-01-01",
        ],
        "in/train/DIAGNOSES_ICD.csv": [
            diagnoses_header,
            "2,1,E8790",
            "1,1,0389",
            "3,2,0380",
        ],
        "in/train/MORTALITY.csv": ["SUBJECT_ID,MORTALITY", "7,1"],
        "in/test/ADMISSIONS.csv": [admissions_header, "3,8,2020-01-01 00:00:00"],
        "in/test/DIAGNOSES_ICD.csv": [diagnoses_header, "4,3,V3001"],
        "in/test/MORTALITY.csv": ["SUBJECT_ID,MORTALITY", "8,-1"],
    }
    read_output = run("visit-sequence-etl --source @/in", files)
    assert_rows_equal(
        read_output("vocabulary")["category", "feature_index"],
        [("038", 0), ("E879", 1)],
    )
    assert_rows_equal(read_output("sequences/split=train"), [(7, 1, [[0], [0, 1]])])
    assert_rows_equal(read_output("sequences/split=test"), [(8, -1, [[]])])


def test_seizure_classifier_reports_test_split_metrics(run):
    rng = np.random.default_rng(0)
    lines = ["X1,X2,X3,y"] + [
        ",".join(map(str, [*rng.integers(10, size=3) + 100 * (n % 2), 1 + n % 2]))
        for n in range(100)
    ]
    files = {f"seizure_{split}.csv": lines for split in ("train", "validation", "test")}
    options = "--network mlp --length 3 --no-ids --epochs 2 --batch-size 1"
    read_output = run(f"seizure-classifier --source @ {options}", files)
    assert read_output("learning_curve").count() == 4
    assert_rows_equal(read_output("test_metrics").drop("loss"), [(100, 1.0)])
    nonzero_cells = read_output("confusion_matrix").where("samples > 0")[
        "label_name", "prediction_name"
    ]
    assert_rows_equal(
        nonzero_cells, [("Seizure", "Seizure"), ("TumorArea", "TumorArea")]
    )


def test_network_report_includes_empty_splits(run):
    rng = np.random.default_rng(0)
    header = ",".join([*(f"X{n + 1}" for n in range(20)), "y"])
    lines = [
        ",".join(map(str, [*rng.integers(10, size=20), 1 + n % 2])) for n in range(7)
    ]
    files = {"seizure_train.csv": [header, *lines], "seizure_validation.csv": [header]}
    read_output = run(
        "seizure-network-report --source @ --length 20 --no-ids --epochs 2", files
    )
    report = read_output("network_report")
    train = report.where("split = 'train'").selectExpr(
        "label_segments", "size(epoch_losses)"
    )
    assert_rows_equal(train, [([4, 3, 0, 0, 0], 2)] * 2)
    empty_splits = report.where("split != 'train'").drop("network", "split")
    assert_rows_equal(
        empty_splits, [(0, [0] * 5, [], [], 2, None, None, [[0] * 5] * 5)] * 4
    )


def test_visit_training_report_includes_empty_split(run):
    files = {
        "in/train/ADMISSIONS.csv": [
            "HADM_ID,SUBJECT_ID,ADMITTIME",
            "1,7,2020-02-01 00:00:00",
        ],
        "in/train/DIAGNOSES_ICD.csv": ["ROW_ID,HADM_ID,ICD9_CODE", "1,1,0389"],
        "in/train/MORTALITY.csv": ["SUBJECT_ID,MORTALITY", "7,1"],
    }
    run("visit-sequence-etl --source @/in", files)
    report = run("visit-training-report --dataset @/out --epochs 1", {})(
        "training_report"
    )
    train, validation = report.orderBy("split").collect()
    assert (train.subjects, train.positives, train.tp + train.fn, train.fp) == (
        1,
        1,
        1,
        0,
    )
    assert validation == (1, "validation", 0, 0, 0, 0, 0, 0, None, None, False)


def test_sgd_evaluate_loads_saved_model(run, tmp_path):
    (tmp_path / "train").write_text("1 0:1\n0 1:1\nbroken\n")
    with pytest.warns(UserWarning, match="Skipped 1 malformed"):
        main(
            f"sgd-train --train {tmp_path}/train --model {tmp_path}/model --width 2".split()
        )
    read_output = run(
        "sgd-evaluate --test @/test --model @/model", {"test": ["1 0:1", "0 1:1", "0"]}
    )
    assert_rows_equal(
        read_output("scores")["label", "prediction", "auc"],
        [(1, 1, 1.0), *[(0, 0, 1.0)] * 2],
    )
    assert_rows_equal(
        read_output("roc_curve")["tpr", "fpr"], [(1.0, 0.0), (1.0, 0.5), (1.0, 1.0)]
    )


def test_sgd_trains_on_all_high_dimensional_count_samples(run, tmp_path):
    events = [f"{n % 50},DIAG{n},,2020-01-01,1" for n in range(4000)]
    read_output = run(
        "count-samples-etl --source @", {"events.csv": events, "mortality.csv": []}
    )
    main(
        f"sgd-train --train {tmp_path}/out/training --model {tmp_path}/out/model".split()
    )
    num_feature_values = read_part_files(tmp_path / "out/training").count(":")
    assert (
        read_output("model/weights").toPandas().samples.sum()
        == num_feature_values
        > 2000
    )


def test_predictions_align_with_unlabelled_patient_ids(run, tmp_path):
    def make_event_lines(patient_ids):
        rows = (f"{n},DIAG{n % 2},,2020-01-01,1" for n in patient_ids)
        return ["patient_id,event_id,event_description,timestamp,value", *rows]

    feature_map = ["idx,event_id", "0,DIAG0", "1,DIAG1", "2,DIAG2"]
    deaths = (f"{n},2020-03-01,1" for n in range(1, 30, 2))
    files = {
        "known/events.csv": make_event_lines(range(30)),
        "known/mortality_events.csv": ["patient_id,timestamp,label", *deaths],
        "known/event_feature_map.csv": feature_map,
        "new/events.csv": [
            *make_event_lines([905, 100, 733]),
            "100,DIAG2,,2020-01-01,1",
        ],
        "new/event_feature_map.csv": feature_map,
    }
    grids = '{"logistic":{"c":[1]}}'
    run(
        f"predict-from-events --labelled @/known --unlabelled @/new --grids {grids}",
        files,
    )
    prediction_lines = set(read_part_files(tmp_path / "out/predictions.csv").split())
    assert prediction_lines == {"Patient_ID,Predicted_Label", "100,0", "733,1", "905,1"}
