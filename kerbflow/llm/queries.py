"""Predefined queries that take ``(spark, data_dir)`` and run each operator over a full table.

They return checksums instead of text and token ids, so results are cheap to store and compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from kerbflow.llm import hash_forest, near_duplicates, packing, quality
from kerbflow.llm.corpus import read_table
from kerbflow.llm.identifiers import PII_TYPES
from kerbflow.llm.licenses import scan_licenses
from kerbflow.llm.sanitisation import sanitise
from kerbflow.llm.sharding import assign_shards
from kerbflow.llm.token_files import read_token_files, write_token_files
from kerbflow.llm.tokens import count_ids, resolve_tokenizer_path
from kerbflow.llm.tree_bpe import encode_documents
from kerbflow.session import new_workspace_path

TOKENIZER = "word_bpe_49k.json"
NUM_SHARDS = 24
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 4096-token sequences."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Chunk and pack ``documents``, replacing each piece's token ids with a checksum."""
    pieces = packing.chunk_documents(documents, resolve_tokenizer_path(TOKENIZER))
    return packing.pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as Simple-8b token files, read them back and checksum each document."""
    output_dir = new_workspace_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        resolve_tokenizer_path(TOKENIZER),
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicates.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


_POLICY = quality.CURRENT_POLICY
_FAILURE_MASK_SQL = " + ".join(
    f"({rule.fails})::BIGINT * {1 << rule.bit}" for rule in quality.RULES
)
QUALITY_VERDICTS_SQL = rf"""WITH
split AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)),
repeats AS (
    SELECT doc_id, count(DISTINCT place + ahead) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(5) AS t(ahead)
    GROUP BY doc_id),
measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(regexp_extract_all(body, '!')) AS n_exclamations,
        len(regexp_extract_all(body, '[\x00-\x08\x0E-\x1F\x{{FFFD}}]')) AS n_broken_chars,
        len([w FOR w IN words IF w = upper(w) AND w <> lower(w)]) AS n_upper_words,
        len([w FOR w IN words IF NOT regexp_matches(w, '\pL')]) AS n_letterless_words,
        len([w FOR w IN words IF trim(lower(w), '.,;:!?"''()') IN {quality.INSULTS}]) AS n_insults,
        coalesce(covered, 0) AS n_repeat_words, len(lines) AS n_lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        len([line FOR line IN lines IF regexp_matches(line, '^\s*[-*•‣◦]\s')]) AS n_bullet_lines,
        len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)$')]) AS n_ellipsis_lines
    FROM split LEFT JOIN repeats USING (doc_id))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    failures & {_POLICY.hard} = 0 AND bit_count(failures & {_POLICY.soft}) <= {_POLICY.tolerated}
        AS kept,
    failures, {_POLICY.version} AS policy_version
FROM (SELECT *, {_FAILURE_MASK_SQL} AS failures FROM measured)"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quality ledger, then apply the current policy to each document in it."""
    ledger = quality.build_ledger(read_table(spark, data_dir, "documents"))
    stored_ledger = quality.write_ledger(
        ledger, new_workspace_path(spark, "quality-ledger")
    )
    return quality.apply_policy(stored_ledger).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.verdict(quality.BASE_POLICY)).alias("base_failed"),
        "kept",
        "failures",
        "policy_version",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by inner product, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return hash_forest.nearest_neighbours(vectors, queries, NUM_NEIGHBOURS)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's redacted spans: identifiers and the terms that disclose them."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_span(span: Column) -> Column:
        return concat_ws(":", span["kind"], span["start"], span["end"])

    def serialize_spans(spans: Column) -> Column:
        return array_join(transform(spans, format_span), ",")

    return sanitise(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PII_TYPES
        ],
        sha2(serialize_spans(filter_spans(*PII_TYPES)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    return encode_documents(
        documents, resolve_tokenizer_path(TOKENIZER), decode=True
    ).select(
        "doc_id",
        count_ids().alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shuffled shards, balanced by row count."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    text_bytes = coalesce("text", lit("")).cast("binary")
    return assign_shards(documents, NUM_SHARDS).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document references or quotes."""
    findings = scan_licenses(read_table(spark, data_dir, "documents")).drop(
        "detections"
    )
    return findings.withColumns(
        {name: array_join(name, ",") for name in ("base_labels", "labels")}
    )
