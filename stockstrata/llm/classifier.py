"""A k-nearest-neighbours (k-NN) document quality classifier.

A latent semantic analysis (LSA) space is fitted to a bounded sample of labelled documents, using
the top singular vectors of their TF-IDF matrix. Their embeddings are broadcast and compared with
every document in blocks, so the neighbour search is exact and no text is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstrata.llm import batches, corpus
from stockstrata.llm.terms import N_TERMS, term_frequencies

MAX_EXAMPLES = 10_000
DIMENSIONS = 48
NEIGHBOURS = 9

_BLOCK_ROWS = 128
_EPSILON = 1e-9
_MIN_DISTANCE = 0.01


@dataclass(frozen=True)
class NeighbourModel:
    """A k-NN model of labelled documents embedded in an LSA space.

    Attributes:
        projection: Matrix that projects term frequencies into the space, including IDF weights.
        vectors: L2-normalized embedding of each training example.
        labels: Label of each training example, from 0 to 1.
    """

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def vote(self, frequencies: np.ndarray, neighbours: int) -> np.ndarray:
        """Return the similarity-weighted mean label of each row's nearest neighbours.

        Cosine similarity s has weight (s / (1 - s)) squared, so a few close examples of a rare
        text type outweigh many distant ones. Ties with the k-th neighbour are included.
        """
        if not len(self.labels):
            return np.full(len(frequencies), 0.5)
        similarities = _l2_normalize(frequencies @ self.projection) @ self.vectors.T
        kth = max(len(self.labels) - neighbours, 0)
        thresholds = np.partition(similarities, kth)[:, [kth]] - _EPSILON
        row_ids, example_ids = np.nonzero(similarities > thresholds.clip(min=0))
        top_similarities = similarities[row_ids, example_ids]
        weights = (top_similarities / (1 - top_similarities + _MIN_DISTANCE)) ** 2
        votes = np.bincount(
            row_ids, weights * self.labels[example_ids], len(similarities)
        )
        weight_sums = np.bincount(row_ids, weights, len(similarities))
        prior = np.full(len(similarities), self.labels.mean())
        return np.divide(votes, weight_sums, out=prior, where=weight_sums > 0)


def fit_neighbours(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
) -> NeighbourModel:
    """Fit an LSA projection to a sample of the labelled documents and embed them.

    Args:
        docs_df: Rows with ``doc_id`` and ``text``. Rows that share an id are deduplicated.
        labels_df: Rows with ``doc_id`` and ``label`` (0 or 1). Rows with a null or no matching
            document are ignored. Multiple labels for one document are averaged.
        max_examples: Maximum sample size, selected by id hash. Bounds the data collected (4 kB
            per example) and broadcast, and the cost of scoring each document.
        dimensions: Number of LSA components to keep.
    """
    labelled_df = (
        labels_df.dropna(subset="label")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    labelled_df = labelled_df.join(docs_df.select("doc_id"), "doc_id", "left_semi")
    sample_df = labelled_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    terms = batches.batch_udf(_pack_term_frequencies, "binary")(corpus.or_empty("text"))
    examples_df = (
        docs_df.select("doc_id", "text")
        .join(F.broadcast(sample_df), "doc_id")
        .select("doc_id", "label", terms.alias("terms"))
        .groupBy("doc_id", "label")
        .agg(F.min("terms").alias("terms"))
    )
    table = examples_df.toArrow().sort_by("doc_id")
    packed, _ = batches.flat_bytes(table["terms"].combine_chunks())
    frequencies = packed.view(np.float32).reshape(-1, N_TERMS)
    projection = _fit_lsa_projection(frequencies, dimensions)
    return NeighbourModel(
        projection, _l2_normalize(frequencies @ projection), table["label"].to_numpy()
    )


def score_quality(
    docs_df: DataFrame, model: NeighbourModel, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5, otherwise 0).

    The score depends only on the full ``text``, so duplicates get the same score. Text that is
    null, has no words or has no similar example gets the mean training label, or 0.5 if the model
    has no examples.
    """
    model_bc = batches.broadcast(docs_df.sparkSession, model)
    score_udf = batches.batch_udf(
        partial(_score_texts, model=model_bc, neighbours=neighbours), "double"
    )
    scored_df = corpus.with_struct_fields(
        docs_df, F.struct(score_udf(corpus.or_empty("text")).alias("score"))
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def is_held_out(doc_id: Column) -> Column:
    """Flag the third of the documents held out as the classifier's test set."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def quality_score_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Fit the quality classifier on the training split and score every document."""
    docs_df = corpus.read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    labels_df = corpus.read_table(spark, corpus_dir, "labels")
    held_out = is_held_out(F.col("doc_id"))
    train_df = labels_df.where(~held_out).select(
        "doc_id", F.col("quality").alias("label")
    )
    scored_df = score_quality(docs_df, fit_neighbours(docs_df, train_df))
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def _fit_lsa_projection(frequencies: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the top right singular vectors of the TF-IDF matrix, scaled by the IDF weights."""
    n_examples = len(frequencies)
    idf = 1 + np.log((1 + n_examples) / (1 + np.count_nonzero(frequencies, axis=0)))
    gram_matrix = np.zeros((N_TERMS, N_TERMS))
    for start in range(0, n_examples, N_TERMS):
        tfidf = _l2_normalize(frequencies[start : start + N_TERMS] * idf)
        gram_matrix += tfidf.T @ tfidf
    components = np.linalg.eigh(gram_matrix).eigenvectors[:, ::-1]
    return idf[:, None] * components[:, : min(dimensions, n_examples)]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=_EPSILON)


def _pack_term_frequencies(texts: pa.Array) -> pa.Array:
    return pa.array(map(bytes, term_frequencies(texts).astype(np.float32)), pa.binary())


def _score_texts(
    texts: pa.Array, model: Broadcast[NeighbourModel], neighbours: int
) -> pa.Array:
    blocks = np.split(
        term_frequencies(texts), range(_BLOCK_ROWS, len(texts), _BLOCK_ROWS)
    )
    scores = np.concatenate([model.value.vote(block, neighbours) for block in blocks])
    # Round because the floating-point error of a matrix product varies with the block shape.
    return pa.array(scores.round(6))
