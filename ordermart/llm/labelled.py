"""Sampling and holdout splitting of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from ordermart.llm.batches import select_texts

NUM_FOLDS = 5


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% evaluation holdout. The split depends only on the id."""
    return coalesce(crc32(doc_id.cast("string")) % NUM_FOLDS == 0, lit(False))


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_labelled: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` (0 or 1) for at most `max_labelled` documents, sampled by id hash.

    Labels other than 0 and 1, including null, are ignored. A document with both labels is positive. If several
    documents share a sampled id, all are returned, so callers that collect the result should deduplicate by id.
    """
    int_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    valid_labels = int_labels.filter(
        col("doc_id").isNotNull() & col("label").isin(0, 1)
    )
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").alias("label")
    )
    sampled_labels = deduplicated_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_labelled
    )
    return select_texts(documents).join(broadcast(sampled_labels), "doc_id")
