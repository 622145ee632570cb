"""Corpus preprocessing pipeline: quality filtering, deduplication, PII redaction and packing.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from kerbflow.llm.corpus import configure_session, read_table
from kerbflow.llm.near_duplicates import drop_near_duplicates
from kerbflow.llm.quality import filter_documents
from kerbflow.llm.queries import build_packing_plan
from kerbflow.llm.sanitisation import sanitise
from kerbflow.session import new_workspace_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty texts."""
    configure_session(spark)
    return filter_documents(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ``doc_id`` in each cluster."""
    configure_session(spark)
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and update ``n_chars`` for the affected documents. No rows are dropped."""
    configure_session(spark)
    # Make the temporary column name longer than any existing one to avoid a collision.
    spans_col = "spans".ljust(max(map(len, docs.columns)) + 1, "_")
    redacted_df = sanitise(docs, spans=spans_col)
    if "n_chars" in docs.columns:
        n_chars = when(size(spans_col) > 0, length("text")).otherwise(col("n_chars"))
        redacted_df = redacted_df.withColumn("n_chars", n_chars)
    return redacted_df.drop(spans_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, returning one row per document chunk."""
    configure_session(spark)
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("pii", hide_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result in the shared workspace."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = new_workspace_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
