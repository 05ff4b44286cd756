"""Sparse linear text classifiers, trained on a bounded sample of labelled documents to score a corpus of any size."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.documents import annotate, text_bytes
from tillstar.llm.ftrl import Ftrl, sigmoid
from tillstar.llm.grams import NGramFeaturizer
from tillstar.operators.rows import any_of, first_per_key, union_by_name
from tillstar.storage import materialize, release

# Additive smoothing: each feature gets this many pseudo-documents that follow the overall label distribution.
_PRIOR_DOCUMENTS = 4


@dataclass(frozen=True)
class TrainingLimits:
    """Limits that bound training memory regardless of corpus size.

    Each of the two labels contributes a random sample of at most `documents_per_label` untruncated documents, up to
    and including the one that reaches `bytes_per_label`. Training uses the `features` most frequent features that
    occur in at least `least_documents` documents.
    """

    documents_per_label: int = 6_000
    bytes_per_label: int = 24 << 20
    features: int = 1 << 20
    least_documents: int = 3


@dataclass(frozen=True)
class TextClassifier:
    """A linear model whose non-zero `weights` are aligned with the sorted feature hashes in `keys`.

    It has at most `TrainingLimits.features` weights, and usually a few hundred.
    """

    grams: NGramFeaturizer
    keys: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability of label 1, computed with one sparse dot product per text."""
        row_idx, feature_idx, values = self.grams.vectors(texts, self.keys)
        return sigmoid(
            self.bias
            + np.bincount(row_idx, values * self.weights[feature_idx], len(texts))
        )


def classify(docs_df: DataFrame, model: TextClassifier, threshold: float) -> DataFrame:
    """Add `score` and `predicted` (1 if `score >= threshold`, else 0). The model is serialized to every task."""
    scored_df = annotate(
        docs_df.drop("predicted"), lambda texts: [model.scores(texts)], "score double"
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def train_classifier(
    docs_df: DataFrame,
    labels_df: DataFrame,
    featurizer: NGramFeaturizer,
    learner: Ftrl,
    prior: float,
    bounds: TrainingLimits,
) -> TextClassifier:
    """Train a classifier on the texts in `docs_df` and (doc_id, label) rows, starting from the probability `prior`.

    Labels other than 0 and 1, and labels without a matching document, are ignored. Ids are deduplicated by keeping
    the maximum label and the text that sorts first. The model is independent of row order and partitioning.
    """
    sample_df, sampling_bias = _sample_labelled_documents(docs_df, labels_df, bounds)
    keys, scales = _select_features(sample_df, featurizer, bounds)
    offset = math.log(prior / (1 - prior))
    coefs = _fit(
        _build_training_examples(sample_df, featurizer, keys, scales),
        learner,
        len(keys) + 1,
        offset + sampling_bias,
    )
    release(sample_df)
    weights = coefs[:-1] * scales
    return TextClassifier(
        featurizer, keys[weights != 0], weights[weights != 0], offset + float(coefs[-1])
    )


def _sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, bounds: TrainingLimits
) -> tuple[DataFrame, float]:
    """Return a stratified sample of (lot, label, text) rows and the log-odds shift from unequal sampling rates."""
    label, sample_key = F.col("label"), F.col("lot")
    valid_labels_df = labels_df.select(
        "doc_id", label.try_cast("double").alias("label")
    ).where(label.isin(0, 1))
    valid_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max(label).cast("int").alias("label")
    )
    valid_labels_df = valid_labels_df.join(
        docs_df.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    valid_labels_df = materialize(
        valid_labels_df.withColumn("lot", F.xxhash64("doc_id")), "labels"
    )
    sampled_ids_df = union_by_name(
        valid_labels_df.where(label == value)
        .orderBy(sample_key)
        .limit(bounds.documents_per_label)
        for value in (0, 1)
    )
    texts_df = docs_df.select("doc_id", text_bytes().alias("text")).join(
        F.broadcast(sampled_ids_df), "doc_id"
    )
    candidates_df = materialize(
        first_per_key(texts_df, ["doc_id"], ["text"]).drop("doc_id"), "drawn"
    )

    sizes = (
        candidates_df.select(label, sample_key, F.length("text").alias("size"))
        .toArrow()
        .sort_by("lot")
        .to_pandas()
    )
    label_filters = []
    sampling_rates = {0: 1.0, 1: 1.0}
    for value, label_count in valid_labels_df.groupBy(label).count().collect():
        label_sizes = sizes[sizes["label"] == value]
        selected = label_sizes[
            label_sizes["size"].cumsum() - label_sizes["size"] < bounds.bytes_per_label
        ]
        label_filters.append(
            (label == value) & (sample_key <= int(selected["lot"].max()))
        )
        sampling_rates[value] = len(selected) / label_count
    sample_df = materialize(candidates_df.where(any_of(label_filters)), "sample")
    release(valid_labels_df, candidates_df)
    return sample_df, math.log(sampling_rates[1] / sampling_rates[0])


def _select_features(
    sample_df: DataFrame, featurizer: NGramFeaturizer, bounds: TrainingLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Select features by document frequency and return their sorted hashes and scale factors.

    The scale is the feature's absolute log odds ratio, as in Wang and Manning, "Baselines and Bigrams" (2012).
    This lets the model learn a rare, discriminative word faster than the many common words around it.
    """
    features_df = annotate(
        sample_df, lambda texts: [featurizer.distinct(texts)], "keys array<bigint>"
    )
    counts = (
        features_df.select(F.explode("keys").alias("key"), "label")
        .groupBy("key")
        .agg(F.count("*").alias("documents"), F.sum("label").alias("positives"))
        .where(F.col("documents") >= bounds.least_documents)
        .orderBy(F.desc("documents"), "key")
        .limit(bounds.features)
        .toArrow()
    )
    keys, doc_freq, pos_freq = (column.to_numpy() for column in counts.columns)
    pos_rate = sample_df.agg(
        (F.count_if(F.col("label") == 1) + 1) / (F.count("*") + 2)
    ).first()[0]
    ratios = (pos_freq / pos_rate + _PRIOR_DOCUMENTS) / (
        (doc_freq - pos_freq) / (1 - pos_rate) + _PRIOR_DOCUMENTS
    )
    order = np.argsort(keys.view(np.uint64))
    return keys.view(np.uint64)[order], np.abs(np.log(ratios))[order]


def _build_training_examples(
    sample_df: DataFrame,
    featurizer: NGramFeaturizer,
    keys: np.ndarray,
    scales: np.ndarray,
) -> DataFrame:
    """Return scaled sparse vectors as (lot, label, places, values), each ending with a constant 1 for the bias term."""

    def vectorize(texts: Sequence[bytes]) -> list[pa.Array]:
        row_idx, feature_idx, values = featurizer.vectors(texts, keys)
        offsets = np.searchsorted(row_idx, np.arange(len(texts) + 1))
        entries = np.insert(feature_idx, offsets[1:], len(keys)), np.insert(
            values * scales[feature_idx], offsets[1:], 1
        )
        return [
            pa.ListArray.from_arrays(offsets + np.arange(len(offsets)), column)
            for column in entries
        ]

    return annotate(
        sample_df, vectorize, "places array<int>, values array<float>", 1 << 20
    ).drop("text")


def _fit(
    examples_df: DataFrame, learner: Ftrl, num_weights: int, offset: float
) -> np.ndarray:
    """Fit weights on the bounded sample in `lot` order. Updates are sequential, so training runs in a single task."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples_by_key = {
            key.as_py(): (
                feature_idx.values.to_numpy(),
                values.values.to_numpy(),
                label.as_py(),
            )
            for batch in batches
            for key, label, feature_idx, values in zip(
                batch["lot"], batch["label"], batch["places"], batch["values"]
            )
        }
        coefs = learner.fit(
            [examples_by_key[key] for key in sorted(examples_by_key)],
            num_weights,
            offset,
        )
        yield pa.record_batch(
            {"place": np.flatnonzero(coefs), "weight": coefs[coefs != 0]}
        )

    sparse_weights = (
        examples_df.repartition(1)
        .mapInArrow(fit_partition, "place bigint, weight double")
        .toArrow()
    )
    weights = np.zeros(num_weights)
    weights[sparse_weights["place"].to_numpy()] = sparse_weights["weight"].to_numpy()
    return weights
