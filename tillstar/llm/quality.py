"""Quality classifier: logistic regression over hashed word n-grams, trained with follow-the-regularised-leader (FTRL).

Low quality shows in a text's writing style and in how much of the text is affected. Features therefore also include
punctuation and repeated words, and all are weighted by frequency.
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

FEATURIZER = NGramFeaturizer(shapes=((0,), (0, 1)), style=True, by_frequency=True)
LEARNER = Ftrl(alpha=10.0, l1=0.1)


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    learner: Ftrl = LEARNER,
    bounds: TrainingLimits = TrainingLimits(),
) -> TextClassifier:
    """Train a quality classifier on `docs` from binary (doc_id, quality) `labels`, within the limits in `bounds`.

    Null ids and labels are ignored, and an id with conflicting labels is treated as high quality (1). If no
    documents are labelled, every text scores 0.8.
    """
    labels_df = labels.select("doc_id", F.col("quality").alias("label"))
    return train_classifier(
        docs, labels_df, FEATURIZER, learner, prior=0.8, bounds=bounds
    )


def score_quality(
    docs: DataFrame, model: TextClassifier, threshold: float = 0.3
) -> DataFrame:
    """Add `score` (the probability that the whole text is high quality) and `predicted` (1 if `score >= threshold`).

    All rows are returned, including duplicates. A null or empty text is scored as having no known features. Existing
    `score` and `predicted` columns are replaced; all others are preserved.
    """
    return classify(docs, model, threshold)
