"""Toxicity scoring with a recurrent network over overlapping sliding windows of each text.

A text's score is the maximum over its windows, so toxic content is detected regardless of position
or text length. Scores depend only on the text. Every row is scored, even with a null or duplicate
``doc_id``. Null, empty and blank texts score 0, as do all texts if either class had no training
examples. Empty input returns an empty result.
"""

import logging
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8

from airweft.llm.arrays import split_batches_by_bytes
from airweft.llm.labelled import sample_balanced_texts
from airweft.llm.tables import configure_arrow_batch_size
from airweft.llm.window_network import WindowNetwork, train_network
from airweft.models.shipping import broadcast

log = logging.getLogger(__name__)

DEFAULT_THRESHOLD = 0.7


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 3000,
    max_bytes: int = 8 << 20,
    seed: int = 0,
) -> WindowNetwork | None:
    """Train a classifier on full documents that have a ``label`` in ``labels``, where 1 is toxic.

    The sample is capped at ``max_documents`` and ``max_bytes`` of text, split evenly between the
    classes, and is used in full. Logs a warning and returns None if either class has no examples.
    """
    sample = sample_balanced_texts(docs, labels, max_documents, max_bytes, seed)
    sample = sample.withColumn("text", make_valid_utf8("text")).toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    network = train_network(sample["text"], sample["label"].to_numpy(), seed)
    if network is None:
        log.warning(
            "There is no labelled toxic text or no clean one, so nothing counts as toxic."
        )
    return network


def toxicity_score(spark: SparkSession, network: WindowNetwork | None) -> Column:
    """Return a column with the probability that each row's ``text`` is toxic."""
    if network is None:
        return lit(0.0)
    configure_arrow_batch_size(spark)
    # Safe to broadcast: the embedding tables have a fixed size of 16 MB.
    broadcast_network = broadcast(spark, network)

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = split_batches_by_bytes([pa.record_batch({"text": texts})])
            scores = [
                pa.array(broadcast_network.value.scores(chunk["text"]))
                for chunk in chunks
            ]
            yield pa.chunked_array(scores, pa.float64()).combine_chunks()

    return score(make_valid_utf8("text"))


def drop_toxic(
    docs: DataFrame, network: WindowNetwork | None, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(toxicity_score(docs.sparkSession, network) < threshold)
