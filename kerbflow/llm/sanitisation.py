"""Redaction of PII and of the terms that would allow re-identification.

Redacting an address is of little use if the surrounding words uniquely identify it. Each direct
identifier is therefore a protected entity c, and corpus statistics measure what a term t reveals:

    disclosure  = log2(N * n(c, t) / (n(c) * n(t)))      the pointwise mutual information
    information = log2(N / n(c))                         the information content of c

N is the document count, n(c) and n(t) are document frequencies, and n(c, t) is the number of
documents containing both. A term that discloses at least ``information / strictness`` is
generalised to a prefix, or removed if the prefix also reaches that threshold. Documents without
an identifier are never changed.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    col,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    length,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    substring,
    transform,
    when,
    xxhash64,
)

from kerbflow.llm.corpus import elementwise_udf, select_texts, unwrap_rows, wrap_rows
from kerbflow.llm.identifiers import entity, find_identifiers
from kerbflow.operators.frames import (
    materialize_and_broadcast_if_small,
    with_columns_evaluated_once,
)
from kerbflow.session import checkpoint

STEM_CHARS = 3
REDACTION_PLACEHOLDER = "[REMOVED]"
SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"

# Python and Spark regexes for a term: a run of letters and digits.
_TERM = re.compile(r"[^\W_]+")
_SPARK_TERM = r"[\p{L}\p{N}]+"


@dataclass(frozen=True)
class DisclosureLimits:
    """Thresholds for flagging a term as a re-identification risk for an entity.

    A ``strictness`` of 1 redacts only terms that fully identify the entity; 2 redacts those that
    disclose half of its information. A term co-occurs with an entity if it appears anywhere in the
    same document. One co-occurrence is enough by default, since a rare name can single out the one
    document with the address. Raise ``min_documents`` to redact only terms that co-occur repeatedly.
    """

    strictness: float = 1.25
    min_documents: int = 1


DEFAULT_LIMITS = DisclosureLimits()


def sanitise(
    documents: DataFrame,
    limits: DisclosureLimits = DEFAULT_LIMITS,
    spans: str | None = "spans",
) -> DataFrame:
    """Sanitise each row's ``text`` and record the redacted spans in the column named by ``spans``.

    Spans are code point offsets into the original text. Identifiers come first, ordered by kind and
    start, followed by ``generalised`` and then ``removed`` terms. An identifier is replaced by its
    kind, e.g. ``[EMAIL]``; overlapping identifiers share the first one's placeholder. A risky term
    is redacted throughout the document. Null and empty texts are returned unchanged with no spans,
    and long texts are scanned in full. Ids are not used, duplicate rows are counted separately, and
    empty input gives empty output.
    """
    annotated = _with_pii_spans(documents)
    has_identifiers = size("spans") > 0
    pii_docs = _filter_rows_with_pii(annotated)
    n_documents = documents.count()
    mentions = _extract_mentions(pii_docs)
    # Entities in exactly the same documents (e.g. an address list) score the same, so keep one.
    entity_groups = _aggregate_entities(mentions).groupBy("n_entity", "held_by")
    pairs = _build_form_entity_pairs(
        documents,
        pii_docs,
        mentions,
        entity_groups.agg(F.min("entity").alias("entity")),
    )
    # Skip counting forms that would be safe even if they occurred in all of the entity's documents.
    worst_case = _with_disclosure_scores(
        pairs.withColumn("n_together", col("n_entity")), n_documents, limits
    )
    candidates = checkpoint(worst_case.filter("risky").select(*pairs.columns))
    risky_pairs = (
        _aggregate_disclosures(candidates, n_documents, limits)
        .filter("risky")
        .select("entity", "form")
    )
    forms_to_redact = (
        candidates.join(checkpoint(risky_pairs), ["entity", "form"], "left_semi")
        .groupBy("number")
        .agg(collect_set("form").alias("forms"))
    )
    redact_udf = elementwise_udf(
        _rewrite, f"struct<text: string, spans: {SPANS_SCHEMA}>"
    )
    redacted = (
        pii_docs.join(checkpoint(forms_to_redact), "number", "left")
        .select("row", redact_udf("row.text", "spans", "forms").alias("result"))
        .select("row", "result.*")
    )
    unchanged = annotated.filter(~has_identifiers).withColumn(
        "text", col("row.text").cast("string")
    )
    extra_cols = {spans: col("spans")} if spans else {}
    return unwrap_rows(redacted.unionByName(unchanged), text=col("text"), **extra_cols)


def compute_disclosures(
    documents: DataFrame, limits: DisclosureLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute the disclosure scores used by :func:`sanitise`, for auditing and threshold tuning.

    Returns one row per ``entity`` (a hash) and ``form`` (a term or a stem) that co-occur in at
    least ``limits.min_documents`` documents, with the three counts, ``disclosure``,
    ``information`` and the ``risky`` flag.
    """
    pii_docs = _filter_rows_with_pii(_with_pii_spans(documents))
    mentions = _extract_mentions(pii_docs)
    pairs = _build_form_entity_pairs(
        documents, pii_docs, mentions, _aggregate_entities(mentions)
    )
    return _aggregate_disclosures(pairs, documents.count(), limits)


def generalise(term: str) -> str | None:
    """Return a term's wildcard prefix, e.g. ``941*`` for a postcode, or None if it is too short."""
    return f"{term[:STEM_CHARS]}*" if len(term) > STEM_CHARS else None


def _with_pii_spans(documents: DataFrame) -> DataFrame:
    # Most texts contain no digit or at sign, so avoid sending them to the Python UDF.
    candidate_text = when(col("text").rlike("[0-9@]"), col("text")).otherwise("")
    spans = elementwise_udf(find_identifiers, SPANS_SCHEMA)(candidate_text)
    return wrap_rows(documents).select("row", spans.alias("spans"))


def _filter_rows_with_pii(annotated: DataFrame) -> DataFrame:
    """Return the rows with PII and a surrogate key ``number``, checkpointed to keep it stable."""
    pii_docs = annotated.filter(size("spans") > 0)
    return checkpoint(pii_docs.withColumn("number", monotonically_increasing_id()))


def _extract_mentions(pii_docs: DataFrame) -> DataFrame:
    """Return one (``number``, ``entity``) row per distinct entity in each document."""
    names = elementwise_udf(_extract_entity_names, "array<string>")("row.text", "spans")
    return checkpoint(
        pii_docs.select("number", names.alias("names"))
        .select("number", explode("names").alias("name"))
        .select("number", xxhash64("name").alias("entity"))
    )


def _aggregate_entities(mentions: DataFrame) -> DataFrame:
    """Compute each entity's document frequency and a hash of its document set (``held_by``)."""
    return mentions.groupBy("entity").agg(
        count("*").alias("n_entity"), bit_xor(xxhash64("number")).alias("held_by")
    )


def _build_form_entity_pairs(
    documents: DataFrame, pii_docs: DataFrame, mentions: DataFrame, entities: DataFrame
) -> DataFrame:
    """Pair each document's forms with its ``entities``, adding the document frequency of both."""
    forms = elementwise_udf(_extract_term_forms, "array<string>")("row.text", "spans")
    mentions_with_counts = mentions.join(
        checkpoint(entities.select("entity", "n_entity")), "entity"
    )
    return (
        pii_docs.select("number", forms.alias("forms"))
        .select("number", explode("forms").alias("form"))
        .join(_compute_document_frequencies(documents), "form", "left")
        .join(materialize_and_broadcast_if_small(mentions_with_counts), "number")
    )


def _aggregate_disclosures(
    pairs: DataFrame, n_documents: int, limits: DisclosureLimits
) -> DataFrame:
    cooccurrences = (
        pairs.groupBy("form", "entity", "n_entity", "n_form")
        .agg(count("*").alias("n_together"))
        .filter(col("n_together") >= limits.min_documents)
        .select(
            "form",
            "entity",
            "n_together",
            "n_entity",
            _form_frequency().alias("n_form"),
        )
    )
    return _with_disclosure_scores(cooccurrences, n_documents, limits)


def _with_disclosure_scores(
    counts: DataFrame, n_documents: int, limits: DisclosureLimits
) -> DataFrame:
    inverse_frequency = lit(n_documents) / col("n_entity")
    disclosure = col("disclosure")
    information = col("information")
    return (
        counts.withColumn(
            "disclosure",
            log2(inverse_frequency * (col("n_together") / _form_frequency())),
        )
        .withColumn("information", log2(inverse_frequency))
        .withColumn(
            "risky", (disclosure > 0) & (disclosure * limits.strictness >= information)
        )
    )


def _form_frequency() -> Column:
    # n_form can undercount: a term adjoining an identifier only splits off once that is removed.
    return greatest("n_form", "n_together")


def _compute_document_frequencies(documents: DataFrame) -> DataFrame:
    """Compute ``n_form``, the document frequency of each ``form`` across the whole corpus."""
    terms = array_distinct(regexp_extract_all(lower("text"), lit(_SPARK_TERM), 0))
    stems = transform(
        F.filter("terms", lambda term: length(term) > STEM_CHARS),
        lambda term: concat(substring(term, 1, STEM_CHARS), lit("*")),
    )
    forms = with_columns_evaluated_once(select_texts(documents), terms=terms).select(
        explode(concat("terms", array_distinct(stems))).alias("form")
    )
    return forms.groupBy("form").agg(count("*").alias("n_form"))


def _find_terms_outside_spans(text: str, spans: list[dict]) -> list[re.Match]:
    terms, cursor = [], 0
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        terms.extend(_TERM.finditer(text, cursor, max(cursor, start)))
        cursor = max(cursor, end)
    return [*terms, *_TERM.finditer(text, cursor)]


def _extract_entity_names(text: str, spans: list[dict]) -> list[str]:
    return sorted(
        {entity(span["kind"], text[span["start"] : span["end"]]) for span in spans}
    )


def _extract_term_forms(text: str, spans: list[dict]) -> list[str]:
    terms = {match[0].lower() for match in _find_terms_outside_spans(text, spans)}
    return sorted(terms | {generalise(term) or term for term in terms})


def _rewrite(text: str, identifiers: list[dict], risky_forms: list[str] | None) -> dict:
    edits = [(*span.values(), f"[{span['kind'].upper()}]") for span in identifiers]
    if forms_to_redact := set(risky_forms or ()):
        term_edits = []
        for match in _find_terms_outside_spans(text, identifiers):
            if (term := match[0].lower()) in forms_to_redact:
                stem = generalise(term)
                if stem is None or stem in forms_to_redact:
                    term_edits.append(("removed", *match.span(), REDACTION_PLACEHOLDER))
                else:
                    term_edits.append(("generalised", *match.span(), stem))
        edits += sorted(term_edits)

    parts, cursor = [], 0
    for _, start, end, replacement in sorted(edits, key=lambda edit: edit[1]):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return {
        "text": "".join([*parts, text[cursor:]]),
        "spans": [edit[:3] for edit in edits],
    }
