"""Quality scoring with k-nearest neighbours in a latent semantic space (Deerwester et al., 1990).

A text's terms are its hashed words, word shapes and repetition features. The latent space comes
from a truncated SVD of the labelled texts' tf-idf matrix. The labelled vectors are broadcast, and
documents are compared with all of them in blocks. Scores depend only on the text.

Null texts are treated as empty, long texts are not truncated, and identical texts get identical
scores. An existing ``score`` column is overwritten and all other columns are preserved. Empty input
produces empty output.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careloom.llm.corpus import text_or_empty
from careloom.llm.shingles import Bags, Words, text_chunks, hash_word_ngrams
from careloom.models.arrays import Ragged, to_list_array
from careloom.models.shards import Shards
from careloom.models.weights import Weights

_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"\"'()[]-",
)
_CLASS_OF_BYTE = np.array(
    [
        sum(n * (byte in members) for n, members in enumerate(_BYTE_CLASSES, 1))
        for byte in range(256)
    ]
)
_CLASSES = len(_BYTE_CLASSES) + 1
_LENGTH_STEPS = 4
_WORD_TERMS = 1024
_SHAPE_TERMS = _CLASSES**2 * _LENGTH_STEPS
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + 2
_EXAMPLES_PER_TASK, _BLOCK_ROWS = 2048, 64
# Quantizing unit vectors makes their float32 dot products exact, so scores never depend on batching.
_QUANTIZATION_STEP = 2.0**-11


@dataclass(frozen=True)
class KnnClassifier:
    """A k-NN model holding the latent projection and the unit vectors of the labelled texts."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the cosine-weighted mean label of the nearest neighbours.

        All neighbours tied with the k-th are included. A text with no similar labelled example,
        such as an empty text, gets the overall mean label, or 0.5 if there are no labels.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            chunks = text_chunks([pa.record_batch({"text": texts})])
            return pa.array(
                np.concatenate(
                    [[], *(broadcast_model.value.vote(c["text"]) for c in chunks)]
                )
            )

        # Mark the UDF as nondeterministic so that filtering on the score does not evaluate it twice.
        return docs.withColumn("score", score.asNondeterministic()(text_or_empty()))

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Compute the score of each text in an Arrow array."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        scores = np.full(len(texts), self.labels.mean())
        queries = latent_vectors(texts, self.projection)
        kth = -min(self.neighbours, len(self.labels))
        for start in range(0, len(texts), _BLOCK_ROWS):
            cosines = queries[start : start + _BLOCK_ROWS] @ self.vectors.T
            cutoff = np.partition(cosines, kth, axis=1)[:, [kth]].clip(
                min=_QUANTIZATION_STEP**2
            )
            row, neighbour = np.divmod(
                np.flatnonzero(cosines >= cutoff), len(self.labels)
            )
            weights = cosines[row, neighbour]
            weight_sums = np.bincount(row, weights)
            votes = np.bincount(row, weights * self.labels[neighbour])
            np.divide(
                votes,
                weight_sums,
                out=scores[start : start + len(weight_sums)],
                where=weight_sums > 0,
            )
        return scores


def fit_knn_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 16_384,
    dimensions: int = 48,
    neighbours: int = 15,
) -> KnnClassifier:
    """Fit a classifier on up to ``max_examples`` labelled documents, sampled by id hash.

    ``labels`` has ``doc_id`` and a ``label`` between 0 and 1. Null ids and labels are ignored, and
    labels are averaged per id. If an id has several texts, the one with the smallest hash is used.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min_by("text", F.xxhash64("text")).alias("text"))
    )
    shards = Shards.deal(
        examples, "doc_id", math.ceil(max_examples / _EXAMPLES_PER_TASK)
    )
    projection = _fit_projection(shards, dimensions)

    def embed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            vectors = to_list_array(latent_vectors(chunk["text"], projection))
            yield pa.record_batch({"vector": vectors, "label": chunk["label"]})

    table = shards.rows.mapInArrow(embed, "vector array<float>, label double").toArrow()
    vectors = (
        table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
    )
    return KnnClassifier(projection, vectors, table["label"].to_numpy(), neighbours)


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return sqrt(term count / word count) per text and term, or zeros for texts with no words."""
    words = Words.of(texts)
    hashes = words.hashes()
    row_ids = hashes.owners

    def count_terms(terms: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(
            row_ids * width + terms, minlength=len(texts) * width
        ).reshape(-1, width)

    def count_duplicates(ngrams: Ragged) -> np.ndarray:
        return ngrams.lengths - np.bincount(Bags.of(ngrams).owners)

    first_class, last_class = (
        _CLASS_OF_BYTE[words.data[pos]] for pos in (words.starts, words.ends - 1)
    )
    length_bucket = np.minimum((words.ends - words.starts + 2) >> 2, _LENGTH_STEPS - 1)
    repeats_previous = (hashes.items[1:] == hashes.items[:-1]) & (
        row_ids[1:] == row_ids[:-1]
    )
    columns = [
        count_terms((hashes.items % _WORD_TERMS).view(np.int64), _WORD_TERMS),
        count_terms(
            (first_class * _CLASSES + last_class) * _LENGTH_STEPS + length_bucket,
            _SHAPE_TERMS,
        ),
        np.bincount(row_ids[1:][repeats_previous], minlength=len(texts)),
        count_duplicates(hash_word_ngrams(hashes, 4)),
    ]
    return np.sqrt(np.column_stack(columns) / np.maximum(hashes.lengths, 1)[:, None])


def latent_vectors(texts: pa.Array, projection: np.ndarray) -> np.ndarray:
    """Embed texts as unit vectors in the latent space, or zeros if their projection is zero."""
    vectors = term_frequencies(texts) @ projection
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1e-9)
    return (np.rint(vectors / _QUANTIZATION_STEP) * _QUANTIZATION_STEP).astype(
        np.float32
    )


def _fit_projection(examples: Shards, dimensions: int) -> np.ndarray:
    """Compute the top right singular vectors of the tf-idf matrix from its summed Gram matrix."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Weights:
        gram = np.zeros((_NUM_TERMS, _NUM_TERMS))
        doc_freqs = np.zeros(_NUM_TERMS)
        num_docs = 0
        for chunk in text_chunks(batches, 2**21):
            term_freqs = term_frequencies(chunk["text"])
            gram += term_freqs.T @ term_freqs
            doc_freqs += np.count_nonzero(term_freqs, axis=0)
            num_docs += len(term_freqs)
        lower_triangle = gram[np.tril_indices(_NUM_TERMS)].astype(np.float32)
        return {
            "gram": lower_triangle,
            "holders": doc_freqs,
            "rows": np.array(num_docs),
        }

    coalesced = Shards(examples.rows.coalesce(examples.count), examples.count)
    totals = coalesced.total(compute_moments, _NUM_TERMS**2) or compute_moments(
        iter([])
    )
    gram = np.zeros((_NUM_TERMS, _NUM_TERMS))
    gram[np.tril_indices(_NUM_TERMS)] = totals["gram"]
    idf = (1 + np.log((1 + totals["rows"]) / (1 + totals["holders"])))[:, None]
    eigenvalues, eigenvectors = np.linalg.eigh(idf * gram * idf.T)
    return (idf * eigenvectors * (eigenvalues > 1e-6 * eigenvalues[-1]))[
        :, -dimensions:
    ]
