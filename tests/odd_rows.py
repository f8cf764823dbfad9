"""Edge-case rows for every table. All people, codes and malformed values are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
NOON = datetime(2015, 6, 1, 12)

INVALID_DATES = [
    None,
    "",
    "2015-1-1",
    "2015-01-1 ",
    "2015-01-1T",
    " 2015-01-01",
    "2015-01-01\n",
    "2015-01-01 00:00:00",
    "+015-01-01",
    "0000-01-01",
    "2015-02-29",
    "٢٠١٥-٠١-٠١",
]
DESCRIPTIONS = [
    "",
    " padded ",
    'say "hi", \\',
    '\\"',
    "a\rb",
    "a\r\nb",
    "#first",
    "é" * 6000,
]
TIMESTAMP_STRINGS = [
    "2016-02-29",
    "2016-02-29 23:59:59",
    "2016-12-31T23:30:00-05:30",
    "2016-01-01T00:10:00+18:00",
    "2016-01-01T00:10:00-00:30",
    "2016-01-01T00:10:00+18:01",
    "2016-01-01T00:10:00",
    "2016-01-01 00:10:00Z",
    "2016-01-01 24:00:00",
    "2016-01-01 23:59:60",
    "2016-03-13 02:30:00",
    *INVALID_DATES,
]
VALID_NUMBERS = [" 1,234.5 ", "+.5", "5.", "-0", "1e2", "1E-2"]
INVALID_NUMBERS = ["1e999", "Infinity", "1d", "0x1p3", "\t5", "5\n"]
SPARSE_LINES = [
    "1",
    "-0",
    "+1e0 0:1 3189:2.5e-1",
    "\t0.0\t007:.5  9:-1. \x0b\x0c",
    "0 1:1.5e2 2:0",
    "1 1:1\r\n2:1",
    "1 " + " ".join(f"{index}:0.25" for index in range(3190)),
    "",
    " ",
    "2 1:1",
    "1:1 2:1",
    "1 3190:1",
    "1 99999999999999999999:1",
    "1 1:1 99999999999:1",
    "1 2:1 1:1",
    "1 2:1 2:1",
    "1 -1:1",
    "1 1:1e999",
    "1 1:nan",
    "1 1:1d",
    "1 1:1.5.5",
    "1 1:1:1",
    "1 1:",
    "1 1:1",
]

EDGE_CASE_ROWS = {
    "patient_events": [
        *((-1, "DIAGodd", None, day, 1.0) for day in INVALID_DATES),
        *((-2, "DRUGodd", text, "2015-01-01", 0.1) for text in DESCRIPTIONS),
        *(
            (-2, code, None, "2015-01-01", 1.0)
            for code in ("", " ", "\U0001f600", "￮", 'a,"b')
        ),
        *(
            (-3, "LABodd", None, "2015-01-01", value)
            for value in (NAN, INF, -INF, None, 0.0)
        ),
        (-3, "DRUGodd", None, "2015-01-01", 12.8),
        (-4, "DRUGodd", None, "2015-01-01", 0.1),
        (-5, "DRUGodd", None, "2015-01-01", -0.000001),
        (-4, "DIAGzero", None, "2015-01-01", 0.0),
        (-5, "DIAGzero", None, "2015-01-01", -2.0),
        (-4, "DIAGminus", None, "2015-01-01", -2.0),
        (-5, "DIAGminus", None, "2015-01-01", -3.0),
        *(
            (-6, "LABodd", None, day, 1.0)
            for day in ("2004-12-08", "2004-12-09", "2010-06-01")
        ),
        *(
            (-7, "LABodd", None, day, 1.0)
            for day in ("2017-12-20", "2017-12-21", "2018-01-19")
        ),
        (2**63 - 1, "LABodd", None, "1500-01-01", 1.0),
    ],
    "mortality_events": [
        (-7, date(2018, 1, 19), None),
        (-7, date(2019, 1, 1), 0),
        (-7, date(2019, 1, 1), 0),
        (-8, date(2012, 1, 1), 1),
    ],
    "sample_lines": [
        *((-1 - i, "validation", line) for i, line in enumerate(SPARSE_LINES)),
        (-100, "extra", "1 1:1"),
    ],
    "subject_mortality": [(-1, 1, "train"), (-2, 0, "validation"), (-3, 1, "test")],
    "admissions": [
        (-1, -1, NOON, "train"),
        (-2, -1, NOON, "train"),
        (-3, -1, NOON, "validation"),
        (-4, -2, NOON, "validation"),
        (-5, -2, datetime(2015, 6, 1, 12, 0, 0, 1), "validation"),
        (-6, -3, NOON, "test"),
    ],
    "admission_diagnoses": [
        *(
            (-1 - i, -1, code, "train")
            for i, code in enumerate(["E8790", "e8790", "0715", "", " 4"])
        ),
        (-10, -2, "0715", "train"),
        (-11, -2, "V3001", "test"),
        (-12, -3, "0715", "validation"),
        (-13, -4, "ZZZ", "validation"),
        (-14, -5, "0719", "validation"),
        (-15, -6, None, "test"),
    ],
    "eeg_segments": [
        (-1, "test", [0] * 178, 1),
        (-2, "test", [-2048, 2047] * 89, 5),
        (-3, "test", [1] * 177, 1),
        (-4, "test", [1] * 179, 1),
        (-5, "test", [1] * 179, None),
        (-6, "test", [1] * 177 + [None], 1),
        (-7, "test", [], 1),
        (-8, "test", None, None),
        (-9, "test", [1] * 178, None),
        (-10, "test", [1] * 178, 0),
    ],
    "encounters": [
        *(
            (f"odd{i}", "000000017-01", text)
            for i, text in enumerate(TIMESTAMP_STRINGS)
        ),
        ("short", "17", "2016-01-01"),
        ("signed", "-00000017-01", "2016-01-01"),
        ("007", " padded ", "2016-01-01"),
    ],
    "encounter_diagnoses": [
        *(
            ("odd0", code)
            for code in ("250.00", "250.0", " 250.00", "", None, "shared")
        ),
        ("short", None),
        ("007", "0389"),
        ("7", "250.00"),
    ],
    "lab_results": [
        *(
            ("000000017-01", NOON, "Glucose", text)
            for text in VALID_NUMBERS + INVALID_NUMBERS
        ),
        ("000000034-01", None, "GLUCOSE", "200"),
        ("000000034-01", NOON, "Glucose", "109.9"),
        ("000000051-01", NOON, "Glucose", "110"),
        ("000000051-01", NOON, "shared", "0"),
        (
            "000000051-01",
            datetime(2016, 3, 13, 2, 30, 0, 123456),
            'tab\t"and"\nline',
            "1",
        ),
    ],
    "medication_orders": [
        ("000000017-01", NOON, "ODDSULIN"),
        ("000000017-01", NOON, "oddformin"),
        ("000000017-01", None, "oddformin"),
        ("000000068-01", NOON, "oddformin "),
        ("000000068-01", NOON, "shared"),
        ("000000085-01", None, None),
    ],
    "code_lists": [
        *(
            ("feature_map", -1 - i, code)
            for i, code in enumerate(
                [
                    "DIAGodd",
                    "DRUGodd",
                    "DRUGodd",
                    "LABodd",
                    "DIAGzero",
                    "DIAGminus",
                    " ",
                ]
            )
        ),
        ("type1_drug", 900, "oddsulin"),
        ("type2_drug", 900, "oddformin"),
        ("type2_drug", 901, "oddformin"),
        ("dx_filter", 900, "SHARED"),
        ("lab_filter", 900, "Shared"),
    ],
}


def write_edge_case_warehouse(source_dir: str, target_dir: Path) -> str:
    for table_name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        records = [dict(zip(table.column_names, row)) for row in rows]
        edge_case_table = pa.Table.from_pylist(records, table.schema)
        pq.write_table(
            pa.concat_tables([edge_case_table, table]),
            target_dir / f"{table_name}.parquet",
        )
    return str(target_dir)
