"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the table directory. All stages
except the last preserve their input columns. The operators in ``airweft.llm`` document how they
handle nulls, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, struct

from airweft.llm import jaccard, mixing, packing, queries, surrogates, toxicity
from airweft.llm.tables import scratch_tables
from airweft.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a network trained on the labels in ``sf_dir``."""
    return toxicity.drop_toxic(docs, queries.get_toxicity_network(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (five-word shingles, Jaccard >= 0.8)."""
    return jaccard.drop_near_duplicates(
        docs, jaccard.SimilarityConfig(shingle_words=5, threshold=0.8)
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars`` for the modified texts."""
    pseudonymized_df = surrogates.pseudonymize_pii(
        docs.select("doc_id", "text", struct("*").alias("row")),
        queries.get_surrogate_key(spark),
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars_expr = expr("if(n_replaced > 0, length(text), row.n_chars)")
        row = row.withField("n_chars", n_chars_expr)
    return pseudonymized_df.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with weights 3, 1, 2, ...; upsampled documents become duplicate rows."""
    return mixing.mix_documents(
        docs, mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, retaining each segment's token IDs."""
    segments_df = packing.pack_documents(
        docs, queries.resolve_tokenizer_path(), queries.END_ID
    )
    return segments_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output to Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as write_scratch:
        for _, stage in intermediate_stages:
            docs = write_scratch(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
