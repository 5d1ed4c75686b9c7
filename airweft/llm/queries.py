"""Queries that run the corpus operators with production settings on the tables in a directory."""

import logging
import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from airweft.errors import AirweftError
from airweft.llm import (
    jaccard,
    mixing,
    neighbours,
    packing,
    periodic_runs,
    quality_classifier,
    quality_rules,
    substrings,
    surrogates,
    toxicity,
    warc,
)
from airweft.llm.labelled import Fold, clean_binary_labels
from airweft.llm.statistics import compute_text_statistics
from airweft.llm.token_counts import count_tokens
from airweft.llm.window_network import WindowNetwork
from airweft.session import materialize, make_temp_path

log = logging.getLogger(__name__)

QUALITY_HOLDOUT = Fold(5, 0)
QUALITY_THRESHOLD = 0.3
TOXICITY_HOLDOUT = Fold(3, 1)
SOURCE_WEIGHTS = (3, 1, 2)
TOKENIZER_FILE, END_ID = "byte_bpe_50k.json", 1
TOKEN_LIMIT = 512
KEY_SETTING = "spark.airweft.surrogateSecret"
PUBLIC_KEY = "airweft"


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in every document with surrogate values."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.pseudonymize_pii(docs_df, get_surrogate_key(spark))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to connected components at Jaccard similarity 0.85 on 4-word shingles."""
    docs_df = read_table(spark, data_dir, "documents")
    return jaccard.find_similarity_components(
        docs_df, jaccard.SimilarityConfig(shingle_words=4, threshold=0.85)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words taken from each document for a 150% mix with source weights 3, 1, 2, ..."""
    docs_df = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(
        docs_df, mixing.assign_cyclic_weights(docs_df, SOURCE_WEIGHTS)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a rule ensemble trained without the holdout fold."""
    statistics_df = materialize(
        compute_text_statistics(read_table(spark, data_dir, "documents"))
    )
    labels_df = clean_binary_labels(read_table(spark, data_dir, "labels"), "quality")
    model = quality_classifier.fit_rule_ensemble(
        statistics_df, labels_df.filter(~QUALITY_HOLDOUT.holds())
    )
    return _build_predictions(
        statistics_df, QUALITY_HOLDOUT, model.score(), QUALITY_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a recurrent network trained without the holdout fold."""
    docs_df = read_table(spark, data_dir, "documents")
    score = toxicity.toxicity_score(spark, get_toxicity_network(docs_df, data_dir))
    return _build_predictions(
        docs_df, TOXICITY_HOLDOUT, score, toxicity.DEFAULT_THRESHOLD
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all documents into pieces and pack them into 2,048-token sequences."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, with duplicates as revisit records, and read back the index."""
    pages_df = read_table(spark, data_dir, "pages")
    archive_dir = make_temp_path(spark, "archives")
    n_written = warc.write_archives(pages_df, archive_dir, datetime.now(timezone.utc))
    index_df = warc.read_index(spark, archive_dir).drop("url")
    if (n_read := index_df.count()) != n_written:
        raise AirweftError(
            f"{archive_dir} holds {n_read} of {n_written} records; is it shared?"
        )
    return index_df


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the base rules and the cutoffs certified for its language."""
    labels_df = clean_binary_labels(read_table(spark, data_dir, "labels"), "quality")
    return quality_rules.screen_documents(
        read_table(spark, data_dir, "documents"), labels_df
    ).verdicts


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in an earlier document; return counts and a digest of the rest."""
    deduplicated_df = substrings.remove_repeated_passages(
        read_table(spark, data_dir, "documents"), 13
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", _words_digest().alias("kept_sha256")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents with more than 512 tokens."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path()
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def build_periodic_run_report(docs_df: DataFrame) -> DataFrame:
    """Report each document's run count, most repeated run, and digests of runs and collapsed text."""
    collapsed_df = periodic_runs.collapse_runs(docs_df.select("doc_id", "text"))
    run_lines_sql = r"transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n'))"
    return collapsed_df.withColumn(
        "strongest", periodic_runs.most_repeated_run()
    ).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        expr("1000 * strongest.length DIV strongest.period AS exponent_milli"),
        expr(f"sha2(array_join({run_lines_sql}, ''), 256) AS runs_sha256"),
        _words_digest().alias("collapsed_sha256"),
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key. The default is public; set your own for real data."""
    key = spark.conf.get(KEY_SETTING, PUBLIC_KEY)
    if key == PUBLIC_KEY:
        log.warning(
            "%s is not set, so anyone can recompute the surrogates.", KEY_SETTING
        )
    return key


def get_toxicity_network(docs_df: DataFrame, data_dir: str) -> WindowNetwork | None:
    """Fit the toxicity network using the labels in ``data_dir``, excluding the holdout fold."""
    labels_df = clean_binary_labels(
        read_table(docs_df.sparkSession, data_dir, "labels"), "toxic"
    )
    return toxicity.fit_toxicity(docs_df, labels_df.filter(~TOXICITY_HOLDOUT.holds()))


def build_packing_manifest(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed position of each document piece, with a checksum instead of its token ids."""
    pieces_df = packing.tokenize_and_split(
        docs_df, resolve_tokenizer_path(tokenizer_dir), END_ID
    )
    return packing.place_pieces(
        pieces_df.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )


def _words_digest() -> Column:
    """Return the SHA-256 of the words in ``text``, joined by single spaces."""
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return sha2(coalesce(normalized_text, lit("")), 256)


def _build_predictions(
    df: DataFrame, holdout: Fold, score: Column, threshold: float
) -> DataFrame:
    scored_df = df.select(
        "doc_id", holdout.holds().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
