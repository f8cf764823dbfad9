"""Small synthetic corpora and text helpers for tests."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row key salt range place shift content origin epochs size digest class_id is_kept document"
    " seed tokens position spans bytes removed label vector node"
).split()


def random_words(seed: int, num_words: int) -> list[str]:
    """Generate random words, varied enough that two texts share no word sequence by chance."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeiouébdgklmnprst", k=rng.randint(3, 7)))
        for _ in range(num_words)
    ]


def random_sentences(seed: int, num_words: int) -> str:
    words = random_words(seed, num_words)
    return " ".join(
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, num_words, 10)
    )


def substitute_words(words: list[str], positions, prefix: str = "x") -> list[str]:
    return [f"{prefix}{i}" if i in positions else word for i, word in enumerate(words)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def count_shingles(text: str | None, shingle_size: int = 5) -> Counter:
    words = split_words(text and text.lower())
    return Counter(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
    )


def weighted_jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def make_document_rows(texts) -> list[tuple]:
    return [
        (n, t if isinstance(t, str) else " ".join(t), "web")
        for n, t in enumerate(texts)
    ]


def read_document_rows(warehouse: str) -> list[tuple]:
    table = pq.read_table(
        f"{warehouse}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    return list(zip(*table.to_pydict().values()))


EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", None),
    (3, " \t\r\n\x0b\x0c", "web"),
    (4, random_sentences(4, 80), "web"),
    (4, random_sentences(4, 80), "web"),
    (4, random_sentences(5, 80), "books"),
    (None, random_sentences(6, 80), None),
    (None, random_sentences(7, 80), "Web"),
    (None, None, None),
    (-(2**62), "😀 naïve café İ \x00 <|endoftext|>", "é"),
    (2**62, random_sentences(8, 60_000), "books"),
    (9, "7" * 100_000, "web"),
    (10, "a" * 100_000 + "@ token", "web"),
    (11, "so " * 20_000, "web"),
]
