"""A file-based store with exactly one current JSON document per site."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airweft import folders
from airweft.errors import AirweftError
from airweft.operators.frames import with_expressions, union_all
from airweft.session import checkpoint
from airweft.sinks.files import (
    JSON_OPTIONS,
    export_json,
    replace_non_finite_with_null,
    read_json,
)
from airweft.sinks.keyed_table import KeyedTable

MIN_BUCKETS = 16


@dataclass(frozen=True)
class SiteDocumentStore:
    """JSON Lines with the DDL ``schema`` in ``folder``, hash-partitioned by site into ``bucket=<n>``.

    Documents are first upserted into a keyed table in ``state_folder``. Buckets are always rebuilt
    from that table, so retrying a failed update repairs them. The first update fixes the bucket
    count based on its number of sites, so the cost of updating a site is independent of network size.
    """

    spark: SparkSession
    folder: str
    state_folder: str
    schema: str
    sites_per_bucket: int = 256

    def read(self) -> DataFrame:
        """Read the published documents."""
        return read_json(self.spark, self.folder, self.schema).drop("bucket")

    def update(
        self, documents_df: DataFrame, withdrawn: DataFrame | None = None
    ) -> None:
        """Upsert documents, delete those of ``withdrawn`` sites and rewrite only affected buckets."""
        if not folders.contains_only_matching(
            self.spark, self.folder, "{bucket=*,_*,.spark-staging-*}"
        ):
            raise AirweftError(
                f"{self.folder} holds something else, and is left as it is."
            )
        state_table = KeyedTable(
            self.spark, self.state_folder, self.schema, ["site_id"]
        )
        documents_df = checkpoint(replace_non_finite_with_null(documents_df))
        bucket_expr = f"pmod(xxhash64(site_id), {self._bucket_count(documents_df)})"
        state_table.upsert(documents_df, withdrawn)

        sites_df = (
            documents_df if withdrawn is None else union_all([documents_df, withdrawn])
        )
        affected_buckets = set(
            sites_df.selectExpr(f"collect_set({bucket_expr})").first()[0]
        )
        if not affected_buckets:
            return
        bucket_filter = f"{bucket_expr} IN ({', '.join(map(str, affected_buckets))})"
        current_df = with_expressions(
            state_table.read(lambda df: df.filter(bucket_filter)), bucket=bucket_expr
        )
        writer = (
            current_df.hint("rebalance", "bucket")
            .write.partitionBy("bucket")
            .mode("overwrite")
        )
        writer.options(**JSON_OPTIONS, partitionOverwriteMode="dynamic").json(
            self.folder
        )
        if withdrawn is not None and not withdrawn.isEmpty():
            for empty_bucket in affected_buckets - set(
                current_df.selectExpr("collect_set(bucket)").first()[0]
            ):
                export_json(
                    documents_df.limit(0), f"{self.folder}/bucket={empty_bucket}"
                )

    def _bucket_count(self, documents_df: DataFrame) -> int:
        """Get or initialise the stored bucket count. Existing output without one uses the minimum."""
        metadata_path = f"{self.state_folder}/_buckets"
        if stored_count := folders.read_text_file(self.spark, metadata_path):
            return int(stored_count)
        is_new = not folders.glob_paths(self.spark, f"{self.folder}/bucket=*")
        n_buckets = max(
            MIN_BUCKETS, documents_df.count() // self.sites_per_bucket if is_new else 0
        )
        folders.write_text_file(self.spark, metadata_path, str(n_buckets))
        return n_buckets
