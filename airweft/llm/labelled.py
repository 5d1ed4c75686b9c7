"""Fold assignment by document id and bounded sampling of labelled rows for classifier training."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, octet_length, xxhash64


@dataclass(frozen=True)
class Fold:
    """A data fold containing the rows where ``crc32(doc_id as string) % folds == remainder``."""

    folds: int
    remainder: int

    def holds(self) -> Column:
        """Return a predicate for membership in this fold; false for a null ``doc_id``."""
        checksum = crc32(col("doc_id").cast("string"))
        return (checksum % self.folds).eqNullSafe(self.remainder)


def clean_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``doc_id, label`` row per document, dropping null, invalid and conflicting labels."""
    df = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    return (
        df.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


def seeded_sample(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample up to ``max_rows`` rows, ordered by a ``draw`` hash independent of partitioning."""
    hashed = df.withColumn("draw", xxhash64(lit(seed), *df.columns))
    return hashed.orderBy("draw").limit(max_rows)


def sample_balanced_texts(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int, seed: int
) -> DataFrame:
    """Sample whole documents as ``doc_id, text, label``, capping each label at half of each limit."""
    texts = docs.select("doc_id", "text").filter("text IS NOT NULL")
    sizes = texts.groupBy("doc_id").agg(F.sum(octet_length("text")).alias("bytes"))
    sizes = sizes.filter(col("bytes") <= max_bytes // 2).join(labels, "doc_id")
    negatives, positives = (
        seeded_sample(sizes.filter(col("label") == label), max_documents // 2, seed)
        for label in (0, 1)
    )
    cumulative_bytes = F.sum("bytes").over(Window.partitionBy("label").orderBy("draw"))
    sampled = negatives.union(positives).withColumn("total", cumulative_bytes)
    sampled = sampled.filter(col("total") <= max_bytes // 2).select("doc_id", "label")
    return texts.join(broadcast(sampled), "doc_id")
