"""Toxicity classification with FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Features are binary, so an insult has the same weight in a long text as in a short one. L1 regularization leaves
a few hundred nonzero weights, which are serialized with the job and sent to every task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.classifier import (
    TextClassifier,
    TrainingLimits,
    classify,
    train_classifier,
)
from tillstar.llm.ftrl import Ftrl
from tillstar.llm.grams import NGramFeaturizer

FEATURIZER = NGramFeaturizer(shapes=((0,), (0, 1), (0, 2)))
FTRL_OPTIMIZER = Ftrl(alpha=0.7, l1=0.7)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    learner: Ftrl = FTRL_OPTIMIZER,
    bounds: TrainingLimits = TrainingLimits(),
) -> TextClassifier:
    """Train a classifier on `docs` using the 0/1 (doc_id, toxic) rows of `labels`, subject to the limits in `bounds`.

    Null ids and labels are ignored, and an id with conflicting labels is treated as toxic. If no document is
    labelled, every text scores 0.05.
    """
    training_labels = labels.select("doc_id", F.col("toxic").alias("label"))
    return train_classifier(
        docs, training_labels, FEATURIZER, learner, prior=0.05, bounds=bounds
    )


def score_toxicity(
    docs: DataFrame, model: TextClassifier, threshold: float = 0.5
) -> DataFrame:
    """Add `score`, the probability that the full text is toxic, and `predicted`, 1 if `score` >= `threshold`.

    All rows are returned, including duplicates. A null or empty text scores the same as a text with no known
    features. Existing `score` and `predicted` columns are replaced, and other columns are preserved.
    """
    return classify(docs, model, threshold)
