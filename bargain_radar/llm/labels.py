"""Sampling and holdout splitting of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bargain_radar.llm.batches import doc_id

NUM_FOLDS = 5


def is_held_out() -> Column:
    """Return whether a row is in the 20% of ids held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0


def sample_labels(
    labels: DataFrame, label_column: str, docs: DataFrame, max_documents: int
) -> DataFrame:
    """Sample up to `max_documents // 2` rows of `doc_id` and boolean `label` from each class.

    Rows are sampled by a hash of the id, from the ids present in `docs`. Labels other than 0 and 1
    are ignored, and an id with both labels is treated as positive.
    """
    valid_labels = (
        labels.filter(F.col(label_column).isin(0, 1))
        .groupBy(doc_id())
        .agg(F.bool_or(F.col(label_column) == 1).alias("label"))
        .join(docs.select(doc_id()), "doc_id", "left_semi")
    )
    negatives, positives = (
        valid_labels.filter(F.col("label") == value)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents // 2)
        for value in (False, True)
    )
    return negatives.union(positives)
