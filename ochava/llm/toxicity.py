"""Toxicity scoring with a k-nearest-neighbours classifier over labelled examples.

With a full vocabulary, nearest neighbours match on topic and language rather than tone. The TF-IDF
vectors therefore have one dimension per *cue* (a word associated with toxicity in the examples) and
a single out-of-vocabulary (OOV) dimension for all other words. Term frequencies are square-root
scaled, so a vector reflects cue density and incidental cues in a long text do not mark it as toxic.
Scores depend only on the text.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ochava.llm import arrays
from ochava.llm.block_max import BlockMaxIndex, SparseVector
from ochava.llm.folding import CharNormalizer
from ochava.llm.frames import (
    Materializer,
    make_sliced_udf,
    to_utf8_bytes,
    with_struct_fields,
    workspace,
)
from ochava.operators.lookup import broadcast_if_small

# Ignore words below this fraction of a text's strongest word, which already explains the label.
_MIN_RELATIVE_STRENGTH = 2 / 3
# Used as the IDF of the OOV dimension. Chosen by cross-validation on the training labels.
_OTHER_WORDS_WEIGHT = 0.25
# Added to cosine distances so that an identical example gets a large but finite weight.
_MIN_DISTANCE = 0.05
# Prior slope and intercept for Platt scaling: a vote of 0.5 maps to a score of 0.5.
_DEFAULT_PLATT_PARAMS = (6.0, -3.0)

_RESULT_SCHEMA = (
    "score double, cues array<string>, "
    "neighbours array<struct<doc_id: long, similarity: double, toxic_share: double>>"
)


def _distinct_words(folding: CharNormalizer, texts: pa.Array) -> pa.Array:
    words, rows = folding.words(texts)
    words = words.dictionary_encode()
    rows, codes, _ = arrays.count_pairs(rows, words.indices.to_numpy())
    return arrays.list_array(words.dictionary.take(codes), rows, len(texts))


class _Vocabulary(NamedTuple):
    """Maps words to vector dimensions: one per cue, followed by the OOV dimension."""

    folding: CharNormalizer
    cues: list[str]

    def counts(self, texts: pa.Array) -> list[dict[int, int]]:
        """Return each text's term frequencies in term id order, adding one to the OOV count."""
        words, rows = self.folding.words(texts)
        term_ids = pc.index_in(words, pa.array(self.cues, pa.string())).fill_null(
            len(self.cues)
        )
        term_counts = [Counter() for _ in range(len(texts))]
        for row, term, count in np.transpose(
            arrays.count_pairs(rows, term_ids.to_numpy())
        ).tolist():
            term_counts[row][term] = count
        for counts in term_counts:
            counts[len(self.cues)] += 1
        return term_counts

    def vectors(self, texts: pa.Array, idf: list[float]) -> Iterator[SparseVector]:
        for counts in self.counts(texts):
            weights = [math.sqrt(count) * idf[term] for term, count in counts.items()]
            norm = math.hypot(*weights)
            yield tuple(counts), tuple(weight / norm for weight in weights)


class _ExampleStats(NamedTuple):
    """The minimum id, total count and toxic count of the examples for each indexed vector."""

    doc_id: np.ndarray
    total: np.ndarray
    toxic: np.ndarray

    def tallies(self, neighbours: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.append(self.total, 0)[neighbours],
            np.append(self.toxic, 0)[neighbours],
        )


def _knn_vote(
    similarity: np.ndarray, total: np.ndarray, toxic: np.ndarray, k: int
) -> np.ndarray:
    """Return the distance-weighted toxic fraction of the ``k`` nearest examples.

    Examples with the same vector share their top-``k`` slots equally.
    """
    slots = np.diff(np.minimum(total.cumsum(1), k), prepend=0)
    weights = slots / (1 - similarity + _MIN_DISTANCE)
    return (weights * toxic / np.maximum(total, 1)).sum(1) / np.maximum(
        weights.sum(1), 1e-9
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _calibrate(
    index: BlockMaxIndex, vectors: list[SparseVector], examples: _ExampleStats, k: int
) -> tuple[float, float]:
    """Fit Platt scaling on leave-one-out votes and return the slope and intercept."""
    neighbours, similarity = index.search(vectors, k + 1)
    total, toxic = examples.tallies(neighbours)
    is_self = neighbours == np.arange(len(vectors))[:, None]
    votes = np.concatenate(
        [_knn_vote(similarity, total - is_self, toxic - is_self * y, k) for y in (0, 1)]
    )
    labels = np.repeat([0, 1], len(vectors))
    sample_weights = np.concatenate([examples.total - examples.toxic, examples.toxic])

    features = np.column_stack([votes, np.ones(len(votes))])
    coef, ridge = np.zeros(2), 0.1
    for _ in range(30):
        probs = _sigmoid(features @ coef)
        gradient = features.T @ (sample_weights * (probs - labels)) + ridge * (
            coef - _DEFAULT_PLATT_PARAMS
        )
        hessian = features.T * (
            sample_weights * probs * (1 - probs)
        ) @ features + ridge * np.eye(2)
        coef -= np.linalg.solve(hessian, gradient)
    return float(coef[0]), float(coef[1])


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval for a proportion, with z = 2."""
    return (
        successes + 2 - 2 * F.sqrt(successes * (trials - successes) / trials + 1)
    ) / (trials + 4)


def _select_vocabulary(
    examples: DataFrame, max_cues: int, materialize: Materializer
) -> _Vocabulary:
    """Select words that are among the most predictive in at least two distinct toxic texts.

    Texts are deduplicated by word set so that rare words in a duplicated text do not become cues.
    """
    normalizer = CharNormalizer()
    distinct_words_udf = make_sliced_udf(
        partial(_distinct_words, normalizer), "array<string>"
    )
    tokenized = examples.select(
        "toxic", F.sort_array(distinct_words_udf("text")).alias("words")
    )
    texts = materialize(tokenized.groupBy("words").agg(F.max("toxic").alias("toxic")))

    def explode_words(df: DataFrame) -> DataFrame:
        df = df.withColumn("row", F.xxhash64("words"))
        return df.select("row", "toxic", F.explode("words").alias("word"))

    base_rate = texts.agg(F.avg("toxic")).first()[0] or 0.0
    strength = _wilson_lower_bound(F.sum("toxic"), F.count("*"))
    predictive_words = (
        explode_words(texts)
        .groupBy("word")
        .agg(strength.alias("strength"), F.sum("toxic").alias("hits"))
        .where(
            (F.col("hits") > 1) & (F.col("strength") > 2 * base_rate / (1 + base_rate))
        )
    )
    predictive_words = broadcast_if_small(materialize(predictive_words))
    scored_words = explode_words(texts.where("toxic = 1")).join(
        predictive_words, "word"
    )
    min_strength = (
        F.max("strength").over(Window.partitionBy("row")) * _MIN_RELATIVE_STRENGTH
    )
    candidates = scored_words.withColumn("least", min_strength).where(
        "strength >= least"
    )
    ranked_cues = (
        candidates.groupBy("word")
        .count()
        .where("count > 1")
        .orderBy(F.desc("count"), "word")
    )
    return _Vocabulary(normalizer, [row.word for row in ranked_cues.take(max_cues)])


def _compute_idf(docs: DataFrame, vocab: _Vocabulary) -> list[float]:
    term_ids_udf = make_sliced_udf(
        lambda texts: pa.array(map(list, vocab.counts(texts))), "array<long>"
    )
    doc_terms = docs.select(term_ids_udf(to_utf8_bytes("text")).alias("terms")).select(
        F.explode("terms")
    )
    doc_freq = Counter(dict(doc_terms.groupBy("col").count().collect()))
    n_docs = doc_freq[len(vocab.cues)]
    idf = [
        1 + math.log((1 + n_docs) / (1 + doc_freq[term]))
        for term in range(len(vocab.cues))
    ]
    return [*idf, _OTHER_WORDS_WEIGHT]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted k-NN model: vocabulary, IDF weights, example index and calibration parameters."""

    terms: _Vocabulary
    idf: list[float]
    index: BlockMaxIndex
    examples: _ExampleStats
    k: int
    calibration: tuple[float, float]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (the probability that ``text`` is toxic), ``cues`` and ``neighbours``.

        Neighbours are the nearest distinct example vectors, each identified by its minimum id. Null
        text is treated as empty and scores like any text without cues. Rows are scored
        independently, without a shuffle. Existing columns with the same names are replaced.
        """
        broadcast = docs.sparkSession.sparkContext.broadcast(
            (tuple(self.index), tuple(self.examples))
        )
        vocab, idf, k, (slope, intercept) = (
            self.terms,
            self.idf,
            self.k,
            self.calibration,
        )

        def score_batch(texts: pa.Array) -> pa.Array:
            index = BlockMaxIndex(*broadcast.value[0])
            examples = _ExampleStats(*broadcast.value[1])
            unique_vectors: dict[SparseVector, int] = {}
            vectors = vocab.vectors(texts, idf)
            vector_ids = [
                unique_vectors.setdefault(vector, len(unique_vectors))
                for vector in vectors
            ]
            neighbours, similarity = index.search(list(unique_vectors), k)
            total, toxic = examples.tallies(neighbours)
            is_valid = neighbours >= 0
            neighbour_structs = arrays.struct_array(
                doc_id=examples.doc_id[neighbours[is_valid]],
                similarity=similarity[is_valid],
                toxic_share=toxic[is_valid] / total[is_valid],
            )
            matched_cues = [
                [vocab.cues[term_id] for term_id in term_ids[:-1]]
                for term_ids, _ in unique_vectors
            ]
            return arrays.struct_array(
                score=_sigmoid(
                    slope * _knn_vote(similarity, total, toxic, k) + intercept
                ),
                cues=pa.array(matched_cues, pa.list_(pa.string())),
                neighbours=arrays.list_array(
                    neighbour_structs, is_valid.nonzero()[0], len(unique_vectors)
                ),
            ).take(vector_ids)

        return with_struct_fields(
            docs, make_sliced_udf(score_batch, _RESULT_SCHEMA)(to_utf8_bytes("text"))
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    k: int = 7,
    max_examples: int = 50_000,
    max_cues: int = 20_000,
) -> ToxicityModel:
    """Fit a model on the ``docs`` whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Document frequencies are computed over all ``docs``. Null ids and labels are ignored, and
    conflicting labels resolve to toxic. With no examples, every text scores about 0.05.

    Args:
        k: Number of nearest examples that vote.
        max_examples: Maximum number of examples to index, sampled by a hash of the id. Together
            with ``max_cues`` it bounds the size of the model, which every executor holds.
    """
    texts = docs.select("doc_id", to_utf8_bytes("text"))
    valid_labels = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    valid_labels = valid_labels.join(texts, "doc_id", "left_semi")
    sample = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    with workspace() as materialize:
        labelled = materialize(texts.join(F.broadcast(materialize(sample)), "doc_id"))
        vocab = _select_vocabulary(labelled, max_cues, materialize)
        idf = _compute_idf(docs, vocab)

        def vectorize(texts: pa.Array) -> pa.Array:
            term_ids, weights = zip(*vocab.vectors(texts, idf))
            return arrays.struct_array(
                terms=pa.array(term_ids), weights=pa.array(weights)
            )

        vectorize_udf = make_sliced_udf(
            vectorize, "terms array<long>, weights array<double>"
        )
        by_vector = with_struct_fields(labelled, vectorize_udf("text")).groupBy(
            "terms", "weights"
        )
        vector_stats = by_vector.agg(F.min("doc_id"), F.count("*"), F.sum("toxic"))
        rows = vector_stats.orderBy("terms", "weights").take(max_examples)

    vectors = [row[:2] for row in rows]
    examples = _ExampleStats(
        *np.array([row[2:] for row in rows], np.int64).reshape(-1, 3).T
    )
    index = BlockMaxIndex.build(vectors)
    return ToxicityModel(
        vocab, idf, index, examples, k, _calibrate(index, vectors, examples, k)
    )
