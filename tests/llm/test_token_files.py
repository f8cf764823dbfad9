import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from careloom.llm import queries
from careloom.llm.token_encoder import TokenEncoder
from careloom.llm.token_files import TokenLayout, read_token_range, write_token_files
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_document_rows,
    random_words,
    read_document_rows,
)
from tests.support import assert_rows_equal

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
BYTE_LEVEL_TOKENIZER_PATH = str(TOKENIZER_DIR / queries.TOKENIZER_NAME)
ENCODERS = [
    TokenEncoder(file.read_text("utf-8"))
    for file in sorted(TOKENIZER_DIR.glob("*.json"))
]
TEXT_FRAGMENTS = [*"  \n\t.,'sa7é  　\x85\x1c😀語", "'ll", "word", "<|endoftext|>"]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_chunked_encoding_matches_full_text_encoding(texts):
    for encoder in ENCODERS:
        offsets, token_ids = encoder.encode(pa.array(texts))
        expected = [
            encoder.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            sequence.tolist() for sequence in np.split(token_ids, offsets[1:-1])
        ] == expected


def test_token_index_matches_sequential_encoding(spark, warehouse, as_if_large):
    tokenizer = Tokenizer.from_file(BYTE_LEVEL_TOKENIZER_PATH)
    rows = sorted(read_document_rows(warehouse))
    sequences = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for _, text, _ in rows
    ]
    expected = [
        (row[0], start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for row, token_ids, start in zip(
            rows, sequences, accumulate(map(len, sequences), initial=0)
        )
    ]
    assert_rows_equal(queries.token_index(spark, warehouse), expected)


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_files_round_trip_edge_case_rows(
    spark, corpus, tmp_path, encoding, stored_as
):
    layout = TokenLayout(encoding, row_group_bytes=2**16, page_bytes=2**12)
    written_df = write_token_files(
        corpus(EDGE_CASE_ROWS), str(tmp_path), BYTE_LEVEL_TOKENIZER_PATH, 2, layout
    )
    rows = written_df.orderBy("start").collect()
    tokenizer = Tokenizer.from_file(BYTE_LEVEL_TOKENIZER_PATH)
    decoded = [(row.doc_id, tokenizer.decode(row.ids[:-1], False)) for row in rows]
    assert sorted(decoded, key=repr) == sorted(
        ((doc_id, text or "") for doc_id, text, _ in EDGE_CASE_ROWS), key=repr
    )
    assert [r.doc_id for r in rows] == sorted(
        doc_id for doc_id, _, _ in EDGE_CASE_ROWS if doc_id
    ) + [None] * 3
    assert [r.start for r in rows] == list(
        accumulate((len(r.ids) for r in rows[:-1]), initial=0)
    )

    footers = [
        pq.read_metadata(file) for file in (tmp_path / "tokens").glob("*.parquet")
    ]
    column_chunks = [
        footer.row_group(i).column(4)
        for footer in footers
        for i in range(footer.num_row_groups)
    ]
    assert len(column_chunks) > len(footers)
    assert all(
        chunk.has_offset_index and chunk.has_column_index for chunk in column_chunks
    )
    assert stored_as in max(column_chunks, key=lambda chunk: chunk.num_values).encodings

    range_df = read_token_range(spark, str(tmp_path), rows[4].start + 1, rows[6].start)
    assert sorted(row.start for row in range_df.collect()) == [
        rows[4].start,
        rows[5].start,
    ]


def test_read_token_range_prunes_parquet_pages(spark, corpus, tmp_path, configure):
    configure("spark.sql.adaptive.enabled", "false")
    docs_df = corpus(make_document_rows(random_words(n, 10) for n in range(800)))
    layout = TokenLayout(page_documents=4)
    rows = (
        write_token_files(docs_df, str(tmp_path), BYTE_LEVEL_TOKENIZER_PATH, 2, layout)
        .orderBy("start")
        .collect()
    )
    for first, last in ((0, 0), (50, 53), (150, 430), (799, 799)):
        range_df = read_token_range(
            spark, str(tmp_path), rows[first].start + 1, rows[last].start + 2
        )
        assert sorted(range_df.collect()) == rows[first : last + 1]
        scan = range_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert (
            last - first
            < scan.metrics().apply("numOutputRows").value()
            <= last - first + 12
        )


def test_empty_input_produces_no_tokens(spark, corpus, tmp_path):
    assert (
        write_token_files(
            corpus([]), str(tmp_path), BYTE_LEVEL_TOKENIZER_PATH, 2
        ).count()
        == 0
    )
    assert read_token_range(spark, str(tmp_path), 0, 10).count() == 0
