"""Test file formats and stored tables. All records and malformed lines are synthetic."""

from datetime import datetime

import pytest

from careloom.plans import ingest
from careloom.sources.batches import BatchTable, KeyedTable
from careloom.sources.clinical import read_code_list
from careloom.sources.signals import read_signals
from careloom.sources.sparse_text import read_samples
from careloom.sources.text import read_csv, read_named_columns, write_csv
from tests.support import assert_rows_equal, read_part_files, collect_sorted_rows


@pytest.fixture
def file_with(tmp_path):
    def write_file(text, name="input.txt"):
        (tmp_path / name).write_bytes(text.encode())
        return str(tmp_path / name)

    return write_file


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "text", ["plain", 'a\n\n1,"",b\r\n' * 40], ids=["one line", "many lines"]
)
def test_csv_is_splittable_only_without_multiline_fields(
    spark, file_with, configure, line_end, text
):
    configure("spark.sql.files.maxPartitionBytes", "300")
    rows = [(n, text if n % 20 == 7 else f'"{n}", \\') for n in range(60)]
    lines = [
        "Id,Text",
        "",
        *(f'{n},"' + field.replace('"', '""') + '"' for n, field in rows),
    ]
    path = file_with(line_end.join(lines))
    multi_line = "\n" in text
    for reader in (read_csv, read_named_columns):
        actual = reader(spark, path, "id int, text string", multi_line=multi_line)
        assert_rows_equal(
            actual, [(n, field.replace(line_end, "\n")) for n, field in rows]
        )
        assert (actual.rdd.getNumPartitions() == 1) == multi_line


def test_mismatched_csv_headers_raise(spark, file_with, tmp_path):
    file_with('a,b\n1,"x\ny"\n', "first.csv")
    file_with("b,a\n1,2\n", "second.csv")
    with pytest.raises(Exception, match="header"):
        read_named_columns(spark, str(tmp_path), "a int, b string").collect()


def test_write_csv_overwrites_only_previous_output(table, file_with, tmp_path):
    for path in (file_with("keep me"), str(tmp_path)):
        with pytest.raises(FileExistsError):
            write_csv(table([(1,)], "n int"), path)
    assert (tmp_path / "input.txt").read_text() == "keep me"

    for n in (1, 2):
        write_csv(table([(n,)], "n int"), str(tmp_path / "out"))
        (tmp_path / "out/_SUCCESS").unlink()
    assert read_part_files(tmp_path / "out") == "n\n2\n"


def test_columns_are_resolved_by_name_and_codes_remain_strings(spark, file_with):
    path = file_with(
        "Extra,Seen,Code_ID\nx,2016-01-01T23:00:00-05:00,250.00\ny,never,0389\n"
    )
    actual = read_named_columns(spark, path, "code_id string, seen timestamp_ntz")
    assert_rows_equal(actual, [("250.00", datetime(2016, 1, 2, 4)), ("0389", None)])


def test_read_code_list_handles_mixed_line_endings(spark, file_with):
    entries = read_code_list(spark, file_with("A\nb \rc,d\r\n\n"))
    assert_rows_equal(entries, [("A",), ("b ",), ("c,d",), ("",)])


@pytest.mark.filterwarnings("ignore:Skipped 1 malformed")
def test_read_samples_parses_labelled_and_unlabelled_layouts(spark, file_with):
    labelled = read_samples(
        spark, file_with("7 1 0:0.5 \r\n8 0\nx 1 0:1\n"), "id label features"
    )
    assert_rows_equal(labelled.rows, [(7, 1, [0], [0.5]), (8, 0, [], [])])
    unlabelled = read_samples(
        spark, file_with("7 1:0.5 3:1\n8\n9 0:1\n"), "id features", 3, 1
    )
    assert_rows_equal(
        unlabelled.rows, [(7, None, [0, 2], [0.5, 1.0]), (8, None, [], [])]
    )


def test_read_samples_infers_feature_count_and_quarantines_rejected_lines(
    spark, file_with, tmp_path
):
    path = file_with("1 0:1 4999:1\n0 7:1\n")
    quarantine_path = str(tmp_path / "rejected")
    samples, num_features = read_samples(spark, path)
    assert (samples.count(), num_features) == (2, 5000)
    with pytest.warns(UserWarning, match="Skipped 1 malformed"):
        assert (
            read_samples(spark, path, width=10, quarantine=quarantine_path).rows.count()
            == 1
        )
    assert_rows_equal(
        spark.read.parquet(quarantine_path).select("line_text"), [("1 0:1 4999:1",)]
    )


def test_duplicate_lines_get_unique_ids_independent_of_input_splits(
    spark, file_with, configure
):
    path = file_with("1 0:1\n0 1:1\n" * 3 + "0\n" * 70_000)
    samples = collect_sorted_rows(
        read_samples(spark, path).rows.select("sample_id", "label")
    )
    assert len(dict(samples)) == 70_006
    configure("spark.sql.files.maxPartitionBytes", "20000")
    assert (
        collect_sorted_rows(read_samples(spark, path).rows.select("sample_id", "label"))
        == samples
    )


def test_invalid_dates_are_quarantined_with_raw_text(spark, file_with, tmp_path):
    for text in ("9,OLD,,never,\n", "1,A,,2010-01-01,1\n2,B,,01/02/2010,\n"):
        ingest.ingest_events(
            spark, file_with(text), str(tmp_path / "out"), header=False
        )
    quarantined = spark.read.parquet(str(tmp_path / "out/events/status=bad_date"))
    assert_rows_equal(
        quarantined.select("patient_id", "date_text"), [(2, "01/02/2010")]
    )


def test_malformed_signals_are_quarantined_with_reason(spark, file_with, tmp_path):
    file_with(
        "id,X1,X2,y\n1,5,6,2\n2,5,2\n3,5,x,2\n4,5,6,two\n5,5,6,1,1\n",
        "seizure_train.csv",
    )
    for split in ("validation", "test"):
        file_with("id,X1,X2,y\n", f"seizure_{split}.csv")
    segments = ingest.ingest_signals(
        spark, str(tmp_path), str(tmp_path / "out"), length=2
    )
    assert_rows_equal(
        segments.drop("split"),
        [
            (1, "ok", 1, [5.0, 6.0], None),
            (2, "bad_readings", None, None, "2,5,2"),
            (3, "bad_readings", None, None, "3,5,x,2"),
            (4, "bad_class", None, None, None),
            (5, "bad_readings", None, None, "5,5,6,1,1"),
        ],
    )


def test_read_signals_generates_unique_ids_when_missing(spark, file_with, tmp_path):
    for split in ("train", "holdout"):
        file_with("X1,X2,y\n5,6,2\n5,6,2\n", f"seizure_{split}.csv")
    segments = read_signals(spark, str(tmp_path), length=2, ids=False)
    assert segments.select("segment_id").distinct().count() == 4
    expected = [(split, [5.0, 6.0], 2, None) for split in ("train", "holdout")]
    assert_rows_equal(segments.drop("segment_id"), expected * 2)


def test_uncommitted_batches_are_ignored_and_committed_batches_are_immutable(
    spark, table, tmp_path
):
    batch_table = BatchTable(spark, str(tmp_path), "n int")
    for batch_id in (0, 1):
        batch_table.append(batch_id, table([(batch_id,)], "n int"))
    (tmp_path / "batch=1/_SUCCESS").unlink()
    assert_rows_equal(batch_table.read(), [(0,)])
    for batch_id in (0, 1):
        batch_table.append(batch_id, table([(9,)], "n int"))
    assert_rows_equal(batch_table.read(), [(0,), (9,)])


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(
    spark, table, tmp_path
):
    keyed_table = KeyedTable(
        spark, str(tmp_path), "key string, n int", ["key"], snapshot_every=2
    )
    batches = [
        [("a", 1, False), ("b", 1, False), ("c", 1, False)],
        [("a", None, False), ("b", None, True)],
        [("b", 3, False), ("c", None, True)],
    ]
    assert_rows_equal(keyed_table.read(), [])
    for batch_id, changes in enumerate(batches):
        keyed_table.merge(
            batch_id, table(changes, "key string, n int, deleted boolean")
        )
    assert_rows_equal(keyed_table.read(1), [("a", None), ("c", 1)])
    assert_rows_equal(keyed_table.read(), [("a", None), ("b", 3)])
    assert not [path for path in keyed_table.read().inputFiles() if "batch=0" in path]
    with pytest.raises(ValueError, match="buckets"):
        KeyedTable(spark, str(tmp_path), "key string, n int", ["key"], buckets=5)
