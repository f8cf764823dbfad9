"""End-to-end CLI job tests on a synthetic event log with hand-computed expected results."""

import pytest

from careloom.cli import JOBS, build_parser, main
from careloom.operators.incremental import WindowFeatureStore
from careloom.sources.tables import read_table
from careloom.streaming.events import patient_summary_table
from tests.support import assert_rows_equal, read_part_files

EVENTS_CSV = """\
1,DIAG1,inside the window,2010-01-01,1.0
1,DIAG1,on the index date,2010-03-01,1.0
1,LAB1,without a value,2010-03-01,
1,DRUG1,a day too late,2010-03-02,1.0
2,DIAG1,a day too early,2004-12-08,1.0
2,DIAG1,on the first day,2004-12-09,1.0
2,LAB1,the last event,2010-06-01,7.5
2,LAB1,the same encounter,2010-06-01,9.0
"""
DEATHS_CSV = "1,2010-03-31,1\n3,2011-01-31,1\n"


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job on the event log and returns its output directory."""

    def run_job(job, *options, header=True):
        files = {"events.csv": EVENTS_CSV, "mortality.csv": DEATHS_CSV}
        if header:
            files = {
                "events.csv": "patient_id,event_id,event_description,timestamp,value\n"
                + EVENTS_CSV,
                "mortality_events.csv": "patient_id,timestamp,label\n" + DEATHS_CSV,
                "event_feature_map.csv": "idx,event_id\n1,DIAG1\n2,LAB1\n",
            }
        for name, text in files.items():
            (tmp_path / name).write_text(text)
        main(
            [
                job,
                "--source",
                str(tmp_path),
                "--output",
                str(tmp_path / "out"),
                *options,
            ]
        )
        return tmp_path / "out"

    return run_job


def test_cohort_report(spark, run):
    output_dir = run("cohort-report")
    statistics = spark.read.parquet(str(output_dir / "statistics"))
    assert_rows_equal(
        statistics.groupBy("cohort").pivot("metric").max("median_value"),
        [("alive", 3, 4, 2001), ("dead", 3, 4, 60)],
    )
    top_labs = spark.read.parquet(str(output_dir / "top_codes")).filter(
        "domain = 'LAB'"
    )
    assert_rows_equal(
        top_labs, [("alive", "LAB", 1, "LAB1", 2), ("dead", "LAB", 1, "LAB1", 1)]
    )


def test_count_samples_etl_overwrites_previous_output(run):
    for _ in range(2):
        output_dir = run("count-samples-etl", header=False)
    lines = (
        read_part_files(output_dir / "training")
        + read_part_files(output_dir / "testing")
    ).splitlines()
    assert sorted(lines) == ["0 0:0.500 1:1.000", "1 0:1.000 1:0.500"]


def test_domain_samples_etl(run):
    output_dir = run("domain-samples-etl")
    first_line = "1 1:1.000000 \r\n"
    second_line = "0 1:0.500000 2:1.000000 \r\n"
    assert (
        read_part_files(output_dir / "features_svmlight.train")
        == first_line + second_line
    )
    assert (
        read_part_files(output_dir / "features.train")
        == f"1 {first_line}2 {second_line}"
    )
    expected_extracts = {
        "index_dates": "patient_id,indx_date 1,2010-03-01 2,2010-06-01 3,2011-01-01",
        "filtered_events": "patient_id,event_id,value 1,DIAG1,1.0 1,LAB1, 2,DIAG1,1.0"
        " 2,LAB1,7.5 2,LAB1,9.0",
        "aggregated_events": "patient_id,feature_id,feature_value 1,1,1.0 2,1,0.5 2,2,1.0",
    }
    for name, lines in expected_extracts.items():
        assert set(read_part_files(output_dir / f"etl_{name}.csv").split()) == set(
            lines.split()
        )


def test_export_unlabelled_samples(run):
    text = read_part_files(run("export-unlabelled-samples") / "test_features.txt")
    assert text == "1 1:1.000000 \r\n2 1:1.000000 2:1.000000 \r\n"


def test_merge_delivery_is_idempotent(spark, run):
    for delivery_id in ("1", "2", "2"):
        output_dir = run("merge-delivery", "--delivery", delivery_id)
    counts = (
        WindowFeatureStore(spark, str(output_dir / "window_features"))
        .read()
        .drop("index_date")
    )
    assert_rows_equal(
        counts, [(1, "DIAG1", 4), (1, "LAB1", 2), (2, "DIAG1", 2), (2, "LAB1", 4)]
    )


def test_tuned_model_scores_unlabelled_samples(spark, tmp_path):
    labelled_path = tmp_path / "labelled.txt"
    unlabelled_path = tmp_path / "unlabelled.txt"
    labelled_path.write_text("".join(f"{n} {n % 2} {n % 2}:1\n" for n in range(20)))
    unlabelled_path.write_text("71 1:1.000000 \r\n70 0:1.000000 \r\n")
    grids = '{"tree": {"max_depth": [1, null], "min_split": [2], "min_leaf": [1]}}'
    tune_command = f"best-model-predictions --train {labelled_path} --validation {labelled_path} --output {tmp_path}"
    main([*tune_command.split(), "--grids", grids])
    leaderboard = spark.read.parquet(str(tmp_path / "leaderboard"))
    assert_rows_equal(
        leaderboard, [("tree", "1,2,1", 2, 20, 20, [1.0] * 5, 1.0, 1.0, True)]
    )

    predict_command = (
        f"predict-unlabelled --samples {unlabelled_path} --model {tmp_path}/model"
    )
    main([*predict_command.split(), "--output", str(tmp_path / "new")])
    lines = read_part_files(tmp_path / "new/predictions.csv").split()
    assert set(lines) == {"Patient_ID,Predicted_Label", "70,0", "71,1"}


def test_run_stream_processes_all_available_files(spark, odd_warehouse, tmp_path):
    events = read_table(spark, odd_warehouse, "patient_events")
    events.write.parquet(str(tmp_path / "patient_events"))
    main(
        f"run-stream --stream patient_summary --source {tmp_path} --output {tmp_path}/out".split()
    )
    summary = patient_summary_table(spark, f"{tmp_path}/out").read()
    assert summary.groupBy().sum("event_count").first()[0] == events.count()


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit):
        main([job.__name__.replace("_", "-"), "--help"])
    assert "URI" in capsys.readouterr().out


def test_cli_option_types_match_job_parameters():
    parse_args = build_parser().parse_args
    options = parse_args(
        "mortality-scores --source a --output b --eta 0.5 --header".split()
    )
    assert (options.eta, options.mu, options.header) == (0.5, 1e-7, True)
    base_args = "best-model-predictions --train a --validation b --output c".split()
    options = parse_args([*base_args, "--grids", '{"logistic": {"c": [1]}}'])
    assert options.grids == {"logistic": {"c": [1]}}
