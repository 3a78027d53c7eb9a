"""k-nearest-neighbour toxicity scoring, with the nearest labelled examples returned as evidence.

Abuse is typically a few words in a long text, so nearest neighbours over the full vocabulary would
only share a topic or language. The TF-IDF space therefore has one dimension per word associated
with toxic labels, plus a pooled dimension for all out-of-vocabulary words. A text's nearest
examples by exact cosine similarity cast a distance-weighted vote. A logistic calibrator, fitted to
the examples' leave-one-out votes, converts the vote to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    lit,
    log,
    min_by,
    monotonically_increasing_id,
    struct,
)

from lanewise.llm.arrays import Batches, HashLookup, RaggedArray, iter_text_chunks
from lanewise.llm.block_max import BlockMaxIndex
from lanewise.llm.frames import sample_labels, text_function
from lanewise.llm.words import minhash, tokenize_alphanumeric, shingles
from lanewise.sources.scratch import cut_lineage

EVIDENCE_SCHEMA = "array<struct<example_id long, cosine double, toxic_share double>>"
PREDICTION_SCHEMA = f"score double, evidence {EVIDENCE_SCHEMA}"
MAX_EVIDENCE_EXAMPLES = 3

# A word is selected as a feature if its G statistic against the label reaches MIN_SIGNIFICANCE
# (p < 0.00001) and it is at least MIN_LIFT times as frequent in toxic examples as in clean ones.
MIN_SIGNIFICANCE = 20.0
MIN_LIFT = 3.0

# The pooled dimension's weight is POOLED_WEIGHT * sqrt(its word count).
POOLED_WEIGHT = 0.2
# A neighbour's vote weight is 1 / (DISTANCE_FLOOR + cosine distance) ** 2.
DISTANCE_FLOOR = 0.02

_COUNTS_SCHEMA = "terms array<long>, counts array<long>"
_STATISTICS_CHUNK_BYTES = 4 << 20


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    max_terms: int = 2_000,
    n_neighbours: int = 15,
) -> ToxicityModel:
    """Train on the full texts of at most ``max_examples`` rows of ``labels`` (doc_id, toxic).

    ``max_examples`` and ``max_terms`` bound the model size. Document frequencies are computed over
    all ``documents``. Near-duplicates with the same label are deduplicated so that repetition does
    not make all their words look toxic. Null labels and labels without a matching document are
    skipped. If an id has conflicting labels, toxic takes precedence.
    """
    binary_labels = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).cast("int").alias("toxic")
    )
    examples = _deduplicate_examples(
        documents, sample_labels(binary_labels, "toxic", max_examples)
    )
    vocabulary = _Vocabulary(_select_discriminative_words(examples, max_terms))
    count_terms = text_function(vocabulary.count_column, _COUNTS_SCHEMA)

    terms_df = documents.select(explode(count_terms("text")["terms"]).alias("term"))
    docs_per_term = dict(terms_df.groupBy("term").count().collect())
    doc_freqs = np.array(
        [docs_per_term.get(term, 0) for term in range(vocabulary.pooled + 1)]
    )
    # Every document has the pooled dimension, so its document frequency equals the corpus size.
    idf = 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs))

    # Merge identical vectors. Sorting puts similar ones in the same block, tightening its bounds.
    entries = (
        examples.groupBy(count_terms("text").alias("vector"))
        .agg(
            F.min("doc_id").cast("long").alias("example_id"),
            F.sum("toxic").alias("toxic"),
            F.count("*").alias("examples"),
        )
        .select("vector.*", "example_id", "toxic", "examples")
    )
    return ToxicityModel(
        vocabulary, idf, sorted(map(tuple, entries.collect())), n_neighbours
    )


def with_toxicity(
    documents: DataFrame, model: ToxicityModel, column: str = "toxicity"
) -> DataFrame:
    """Add or replace ``column`` (:data:`PREDICTION_SCHEMA`), scoring each row's full ``text``.

    The score depends only on the text. Null or empty text scores the same as any text with no
    vocabulary words. If the training examples have a single class, every text gets their smoothed
    toxic rate. With no training examples, every score is 0.
    """
    return documents.withColumn(
        column, text_function(model.judge, PREDICTION_SCHEMA)("text")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score below ``threshold``, preserving all columns."""
    return documents.filter(
        text_function(model.judge, PREDICTION_SCHEMA)("text")["score"] < threshold
    )


class ToxicityModel:
    """A k-NN classifier over an index of labelled example vectors, with logistic calibration."""

    def __init__(
        self,
        vocabulary: _Vocabulary,
        idf: np.ndarray,
        entries: list[tuple],
        n_neighbours: int,
    ):
        self._vocabulary = vocabulary
        self._idf = idf
        self._neighbours = n_neighbours
        terms, counts, *metadata = zip(*entries) if entries else [()] * 5
        self._ids, self._toxic, self._examples = (
            np.array(column, np.int64) for column in metadata
        )
        terms, counts = (
            RaggedArray.from_arrow(pa.array(column, pa.list_(pa.int64())))
            for column in (terms, counts)
        )
        weights = self._unit_weights(terms, counts.values)
        self._index = BlockMaxIndex(terms, weights.values, len(idf))
        self._curve = _LogisticCalibrator.fitted(
            np.reshape(list(self._held_out_votes(terms, weights)), (-1, 3))
        )

    def judge(self, texts: pa.Array) -> list[tuple]:
        terms, counts = self._vocabulary.count(texts)
        weights = self._unit_weights(terms, counts)
        cache = {}
        predictions = []
        for i in range(len(texts)):
            cache_key = terms[i].tobytes(), weights[i].tobytes()
            if cache_key not in cache:
                cache[cache_key] = self._judgement(terms[i], weights[i])
            predictions.append(cache[cache_key])
        return predictions

    def _judgement(self, terms: np.ndarray, weights: np.ndarray) -> tuple:
        neighbours, cosines = self._index.nearest(terms, weights, self._neighbours)
        toxic_rates = self._toxic[neighbours] / self._examples[neighbours]
        evidence = list(
            zip(self._ids[neighbours].tolist(), cosines.tolist(), toxic_rates.tolist())
        )
        return (
            self._curve(_weighted_vote(cosines, toxic_rates)),
            evidence[:MAX_EVIDENCE_EXAMPLES],
        )

    def _unit_weights(self, terms: RaggedArray, counts: np.ndarray) -> RaggedArray:
        tf_idf = (1 + np.log(counts)) * self._idf[terms.values]
        is_pooled = terms.values == self._vocabulary.pooled
        weights = np.where(is_pooled, POOLED_WEIGHT * np.sqrt(counts), tf_idf)
        norms = np.sqrt(RaggedArray(weights**2, terms.bounds).reduce(np.add))
        return RaggedArray(weights / norms[terms.owners], terms.bounds)

    def _held_out_votes(
        self, terms: RaggedArray, weights: RaggedArray
    ) -> Iterator[tuple[float, int, int]]:
        """Yield (leave-one-out vote, label, example count) for each distinct vector and label."""
        for entry, (n_toxic, n_examples) in enumerate(zip(self._toxic, self._examples)):
            neighbours, cosines = self._index.nearest(
                terms[entry], weights[entry], self._neighbours + 1
            )
            other_counts = self._examples[neighbours] - (neighbours == entry)
            top_k = np.flatnonzero(other_counts)[: self._neighbours]
            for label, label_count in enumerate([n_examples - n_toxic, n_toxic]):
                if label_count:
                    toxic_rates = (
                        self._toxic[neighbours] - label * (neighbours == entry)
                    )[top_k] / other_counts[top_k]
                    yield _weighted_vote(
                        cosines[top_k], toxic_rates
                    ), label, label_count


def _weighted_vote(cosines: np.ndarray, toxic_rates: np.ndarray) -> float:
    weights = (DISTANCE_FLOOR + 1 - cosines) ** -2
    return float(weights @ toxic_rates / weights.sum()) if len(weights) else 0.0


@dataclass(frozen=True)
class _LogisticCalibrator:
    """A non-decreasing logistic function that maps a vote to a probability."""

    intercept: float
    slope: float = 0.0

    def __call__(self, vote: float | np.ndarray) -> float | np.ndarray:
        return (1 + np.tanh((self.intercept + self.slope * vote) / 2)) / 2

    @classmethod
    def fitted(cls, outcomes: np.ndarray) -> _LogisticCalibrator:
        """Fit Platt scaling on (vote, label, count) rows, using smoothed targets."""
        if not len(outcomes):
            return cls(-np.inf)
        votes, labels, counts = outcomes.T
        n_toxic = counts @ labels
        n_clean = counts @ (1 - labels)
        targets = np.where(
            labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2)
        )
        intercept_only = cls(np.log((counts @ targets) / (counts @ (1 - targets))))
        design = np.column_stack([np.ones_like(votes), votes])
        coefs = np.zeros(2)
        for _ in range(50):
            probs = cls(*coefs)(votes)
            hessian = design.T * (counts * probs * (1 - probs)) @ design
            coefs += np.linalg.lstsq(
                hessian, design.T @ (counts * (targets - probs)), 1e-12
            )[0]
        return cls(*coefs) if coefs[1] > 0 and np.ptp(votes) > 0 else intercept_only


class _Vocabulary:
    """Maps discriminative words to zero-based term ids. The next id is the pooled dimension."""

    def __init__(self, words: np.ndarray):
        self._words = HashLookup(words)
        self.pooled = len(words)

    def count(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return each text's term ids and counts. The pooled term is last, with a count >= 1."""
        words = tokenize_alphanumeric(texts)
        positions, terms = self._words.matches(words.values)
        matched_terms = RaggedArray(terms, np.searchsorted(positions, words.bounds))
        distinct_terms, counts = matched_terms.counted()
        ends = distinct_terms.bounds[1:]
        term_ids = RaggedArray.of_sizes(
            np.insert(distinct_terms.values, ends, self.pooled),
            distinct_terms.sizes + 1,
        )
        return term_ids, np.insert(counts, ends, words.sizes - matched_terms.sizes + 1)

    def count_column(self, texts: pa.Array) -> pa.StructArray:
        terms, counts = self.count(texts)
        columns = [terms.to_arrow(), RaggedArray(counts, terms.bounds).to_arrow()]
        return pa.StructArray.from_arrays(columns, ["terms", "counts"])


def _deduplicate_examples(documents: DataFrame, sample: DataFrame) -> DataFrame:
    """Keep one sampled text per label and MinHash key. The sample size bounds both broadcasts."""
    minhash_key = text_function(_minhash_keys, "long")("text").alias("family")
    labelled_df = documents.select("doc_id", "text").join(broadcast(sample), "doc_id")
    indexed_df = cut_lineage(
        labelled_df.select("*", minhash_key, monotonically_increasing_id().alias("row"))
    )
    first_per_id = indexed_df.groupBy("doc_id", "toxic").agg(
        F.min(struct("family", "row")).alias("first")
    )
    representatives = first_per_id.groupBy("first.family", "toxic").agg(
        min_by("first.row", "doc_id").alias("row")
    )
    return indexed_df.join(broadcast(cut_lineage(representatives.select("row"))), "row")


def _minhash_keys(texts: pa.Array) -> np.ndarray:
    return minhash(shingles(tokenize_alphanumeric(texts), 3), 1).ravel().view(np.int64)


def _select_discriminative_words(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Return hashes of words significantly more frequent in toxic examples than in clean ones."""
    n_toxic, n_clean = examples.selectExpr(
        "count_if(toxic = 1)", "count_if(toxic = 0)"
    ).first()
    toxic = col("toxic").cast("double")
    clean = col("clean").cast("double")

    def sum_xlogx(*counts: Column | int) -> Column:
        return sum(lit(count) * log(greatest(lit(count), lit(1))) for count in counts)

    cells = sum_xlogx(toxic, clean, n_toxic - toxic, n_clean - clean, n_toxic + n_clean)
    margins = sum_xlogx(
        toxic + clean, n_toxic + n_clean - toxic - clean, n_toxic, n_clean
    )
    g_statistic = 2 * (cells - margins)
    top_words = (
        examples.select("text", "toxic")
        .mapInArrow(_count_examples_per_word, "word long, toxic long, clean long")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(
            (g_statistic >= MIN_SIGNIFICANCE)
            & (toxic * n_clean >= MIN_LIFT * clean * n_toxic)
        )
        .orderBy(g_statistic.desc(), "word")
        .limit(max_terms)
    )
    return np.array([row.word for row in top_words.collect()], np.int64).view(np.uint64)


def _count_examples_per_word(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, _STATISTICS_CHUNK_BYTES):
        doc_words = tokenize_alphanumeric(chunk["text"]).distinct()
        words, inverse, totals = np.unique(
            doc_words.values, return_inverse=True, return_counts=True
        )
        toxic_counts = np.bincount(
            inverse[chunk["toxic"].to_numpy()[doc_words.owners] == 1],
            minlength=len(words),
        )
        yield pa.record_batch(
            {
                "word": words.view(np.int64),
                "toxic": toxic_counts,
                "clean": totals - toxic_counts,
            }
        )
