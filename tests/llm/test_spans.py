"""Tests for PII and secret detection. All names, numbers and credentials are synthetic."""

import hashlib
import random
import re

from careloom.llm import queries
from careloom.llm.personal_data import find_personal_data, redact_personal_data
from careloom.llm.secrets import redact_secrets, scan_secrets
from tests.llm.support import EDGE_CASE_ROWS, make_document_rows, read_document_rows
from tests.support import assert_rows_equal, collect_sorted_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 13 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", 0, bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        0,
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", 0, is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        0,
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        lambda value: len(value) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, lambda value: len(value) >= 20),
    "hex": (r"[0-9a-f]+", 0, lambda value: len(value) >= 24),
}


def reference_span_digest(doc_id, text, rules, sort_key):
    spans = [
        (rule_index, match.start(), match.end(), kind)
        for rule_index, (kind, (pattern, group, is_valid)) in enumerate(rules.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[group])
    ]
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for _, start, end, kind in sorted(spans, key=sort_key)
    )
    counts = (sum(span[3] == kind for span in spans) for kind in rules)
    return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def run_on_random_texts(query, fragments, corpus, warehouse, data_dir):
    rng = random.Random(0)
    random_texts = (
        "".join(rng.choices(fragments, k=rng.choice([3, 20, 400]))) for _ in range(500)
    )
    rows = (
        read_document_rows(warehouse)
        + EDGE_CASE_ROWS[:10]
        + make_document_rows(random_texts)
    )
    docs_df = corpus(rows)
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    return rows, query(docs_df.sparkSession, str(data_dir))


def test_base_pii_spans_match_reference_regexes(corpus, warehouse, tmp_path):
    fragments = [
        *" -.@+_(😀é\n",
        "1",
        "0255",
        "256.",
        "12.3.",
        "a@b.c",
        "4111 1111 1111 1111",
        "+49 30",
    ]
    rows, report_df = run_on_random_texts(
        queries.personal_data_report, fragments, corpus, warehouse, tmp_path
    )
    assert_rows_equal(
        report_df.drop("spans"),
        [
            reference_span_digest(doc_id, text, PII_RULES, tuple)
            for doc_id, text, _ in rows
        ],
    )


def test_base_secret_spans_match_reference_regexes(corpus, warehouse, tmp_path):
    fragments = [
        *" =:\"'😀\n",
        "Token",
        "API_key=",
        "secret",
        "ſecret=",
        "AKIA",
        "Q7" * 4,
        "0af3" * 3,
    ]
    rows, report_df = run_on_random_texts(
        queries.secret_report, fragments, corpus, warehouse, tmp_path
    )
    expected = [
        reference_span_digest(doc_id, text, SECRET_RULES, lambda span: span[1::-1])
        for doc_id, text, _ in rows
    ]
    assert_rows_equal(report_df.drop("spans", "n_live", "n_example"), expected)


def test_assignment_span_starts_at_key_name(spark, corpus, tmp_path):
    texts = ["😀 Token = 'abcdef' secret=short", "0" * 24 + "api_key=" + "f" * 24]
    corpus([(doc_id, text, None) for doc_id, text in enumerate(texts)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected_spans = ["assign:2:17", "hex:0:25,assign:24:56,hex:32:56"]
    assert_rows_equal(
        queries.secret_report(spark, str(tmp_path)).select("spans", "base_sha256"),
        [
            (spans, hashlib.sha256(spans.encode()).hexdigest())
            for spans in expected_spans
        ],
    )


def test_labelling_functions_add_pii_spans_without_false_positives(corpus):
    cases = {
        "Write to j.doe [at] gmail [dot] com today": "Write to [MAILBOX] today",
        "Please call (415) 555-2671.": "Please call [TELEPHONE].",
        "😀 Phone +1 (415) 555-2671.": "😀 Phone [PHONE].",
        "Her SSN is 123-45-6789.": "Her SSN is [SSN].",
        "Pay into DE89 3704 0044 0532 0130 00 now": "Pay into [IBAN] now",
        "He was born on 1984-03-12.": "He was born on [BIRTHDATE].",
        "She lives at 12 Old Mill Road, upstairs": "She lives at [ADDRESS], upstairs",
        "We met Maria Schmidt there": "We met [NAME] there",
        "Dear Quillon Varrick, hello": "Dear [NAME], hello",
        "4111111111111111@mail.org wrote": "[CARD] wrote",
        "See order 415 555 2671 and SKU 000-12-3456": None,
        "The release came on 2019-03-12.": None,
        "Under the General Public License, in Green Valley": None,
    }
    docs_df = corpus(make_document_rows(cases))
    pii_df, classifier = find_personal_data(docs_df)
    redacted_df = redact_personal_data(docs_df, classifier)
    assert collect_sorted_rows(redacted_df) == collect_sorted_rows(
        corpus(make_document_rows(v or k for k, v in cases.items()))
    )
    assert pii_df.filter("size(spans) > 0").count() == 10


def test_owner_count_distinguishes_example_secrets_from_live_secrets(corpus):
    example_token = "ghp_Zr8qLw2Xk9Tb4Vn6Hs1Jd5Fm"
    live_token = "ghp_Pc3Yg7Ua0Ei2Ko9Rt6Wx4Bz8"
    rows = [
        (doc_id, f"use {example_token} or token=q8Zr2LwXk9", f"owner{doc_id % 4}")
        for doc_id in range(8)
    ]
    rows += [(doc_id, f"é {live_token} é", "owner0") for doc_id in range(10, 18)] * 2
    rows += [(20, "password: changeme", None), (21, "db://app:r7Gk2pQz9w@host", None)]
    docs_df = corpus(rows)
    secrets_df = scan_secrets(docs_df)
    spans_df = secrets_df.selectExpr("inline(spans)").select(
        "kind", "verdict", "owners", "repositories"
    )
    assert secrets_df.count() == len(rows)
    assert_rows_equal(
        spans_df.distinct(),
        [
            ("assign", "example", 4, 8),
            ("vendor", "live", 1, 8),
            ("assign", "weak", 1, 1),
            ("url", "live", 1, 1),
        ],
    )
    redacted_texts = {row.text for row in redact_secrets(docs_df, secrets_df).collect()}
    assert redacted_texts == {
        rows[0][1],
        "é [VENDOR] é",
        "password: [ASSIGN]",
        "db://app:[URL]@host",
    }


def test_handles_edge_case_rows_and_texts_with_many_matches(corpus):
    docs_df = corpus(
        [
            *EDGE_CASE_ROWS,
            (12, "a@b.cd token=abcdef " * 5000, None),
            (13, "1 " * 50_000, None),
        ]
    )
    pii_df, classifier = find_personal_data(docs_df)
    doc_ids = [doc_id for doc_id, _, _ in EDGE_CASE_ROWS] + [12, 13]
    for spans_df, expected_counts in (
        (pii_df, {12: 5000}),
        (scan_secrets(docs_df), {9: 1, 10: 1, 12: 5000}),
    ):
        assert_rows_equal(
            spans_df.selectExpr("doc_id", "size(spans)"),
            [(doc_id, expected_counts.get(doc_id, 0)) for doc_id in doc_ids],
        )
    assert collect_sorted_rows(
        redact_personal_data(corpus(EDGE_CASE_ROWS), classifier)
    ) == collect_sorted_rows(corpus(EDGE_CASE_ROWS))


def test_empty_input_returns_no_rows(corpus):
    assert (
        find_personal_data(corpus([]))[0].count()
        == scan_secrets(corpus([])).count()
        == 0
    )
