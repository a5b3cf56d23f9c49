"""Detect and redact personal data (PII) and the terms that could disclose it.

Regexes detect the protected entities: e-mail and IP addresses, card and phone numbers. Masking
those is not enough if another term in the document, such as a rare name, still identifies them.
Following Sánchez and Batet (2016), a term `t` *discloses* an entity `e` if it carries too large a
fraction of the entity's information content:

    log(P(e | t) / P(e))  >  max_disclosure * -log(P(e))

The probabilities are document frequencies over the whole corpus. A disclosing term is generalised
to its prefix if all terms with that prefix, taken together, do not exceed the threshold. Otherwise
it is removed. This module uses only built-in Spark expressions.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_position,
    arrays_zip,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    forall,
    format_string,
    greatest,
    isnull,
    least,
    left,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from reelwise.llm.corpus import TEXT_KEY, join_to_documents, select_keyed_texts
from reelwise.operators.relational import skew_aware_join
from reelwise.scratch import materialize

# One regex per entity kind. Lookbehinds and possessive quantifiers do not change which valid
# entities match; they prevent quadratic time and stack overflows on long runs of letters or digits.
PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TERM_KIND = "term"
KINDS = [*PATTERNS, TERM_KIND]

# Every entity contains a match for this pattern, which is much cheaper than the full regexes.
_PREFILTER_PATTERN = r"[@0-9](?:(?<=@)|[ ().-]*+[0-9])"

_IP_OCTET_PATTERN = r"^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"
_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"


@dataclass(frozen=True)
class RedactionPolicy:
    """Settings for detecting and generalising disclosing terms."""

    # Maximum fraction of an entity's information content that a term may carry.
    max_disclosure: float = 0.8
    # Minimum number of documents in which a term and an entity must co-occur to count as evidence.
    min_support: int = 2
    # Prefix length of a generalised term, in code points.
    kept_letters: int = 3


def find_sensitive_spans(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Find entities and disclosing terms: `doc_id`, `text_hash`, `kind`, `start`, `end`, `mask`.

    Offsets are in code points and `end` is exclusive; `mask` is the span's replacement text.
    Matches of each kind are leftmost and non-overlapping. Invalid ones are dropped: IP octets must
    not exceed 255, cards need 13 to 19 digits that pass the Luhn check, and phones need 9 to 15
    digits. A term that discloses an entity is flagged throughout every document containing that
    entity, except inside entities. Documents without entities have no spans.

    Texts are never truncated. Null texts, empty texts and empty input produce no spans. Duplicate
    rows produce their spans once, but all count towards the frequencies. Rows with a null id are
    dropped, and other columns are ignored.
    """
    texts = select_keyed_texts(docs)
    candidate_docs = materialize(
        texts.filter(col("text").rlike(_PREFILTER_PATTERN))
        .groupBy(*TEXT_KEY, "text")
        .count()
    )
    entities = materialize(_extract_entities(candidate_docs))
    disclosing_terms = materialize(
        _find_disclosing_terms(texts, candidate_docs, entities, policy)
    )

    flagged_docs = join_to_documents(
        candidate_docs, disclosing_terms, TEXT_KEY, "left_semi"
    )
    occurrences = _locate_matches(flagged_docs, {TERM_KIND: _TERM_PATTERN}).withColumn(
        "term", _fold_case("value")
    )
    columns = [*TEXT_KEY, "kind", "start", "end", "mask"]
    entity_spans = entities.withColumn("mask", format_string("[%s]", upper("kind")))
    term_spans = occurrences.join(disclosing_terms, [*TEXT_KEY, "term"])
    spans = entity_spans.select(columns).union(term_spans.select(columns))

    entity_end = when(col("kind") != TERM_KIND, col("end"))
    max_entity_end = F.max(entity_end).over(
        Window.partitionBy(TEXT_KEY).orderBy("start")
    )
    return (
        spans.withColumn("covered", coalesce(max_entity_end, lit(0)))
        .filter((col("kind") != TERM_KIND) | (col("end") > col("covered")))
        .select(columns)
    )


def group_spans_by_document(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and its `spans`, sorted in `KINDS` order and then by start."""
    kind_order = array_position(lit(KINDS), col("kind")).alias("order")
    spans_by_doc = spans.groupBy(TEXT_KEY).agg(
        sort_array(collect_list(struct(kind_order, "kind", "start", "end"))).alias(
            "spans"
        )
    )
    output_spans = transform(
        coalesce("spans", array()), lambda span: span.dropFields("order")
    )
    return (
        select_keyed_texts(docs)
        .select(TEXT_KEY)
        .join(spans_by_doc, TEXT_KEY, "left")
        .select("doc_id", output_spans.alias("spans"))
    )


def redact_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and `text` with its spans masked. Nested spans share one mask."""
    span_window = Window.partitionBy(TEXT_KEY).orderBy("start", desc("end"), "kind")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    edits = (
        spans.withColumn("resume", coalesce(prev_max_end, lit(0)))
        .filter("end > resume")
        .groupBy(TEXT_KEY)
        .agg(
            sort_array(collect_list(struct("start", "resume", "mask"))).alias("edits"),
            F.max("end").alias("tail"),
        )
    )

    def apply_edits(chars: Column) -> Column:
        def build_segment(edit: Column) -> Column:
            length = greatest(edit["start"] - edit["resume"], lit(0))
            unmasked = F.slice(chars, edit["resume"] + 1, length)
            return concat(array_join(unmasked, ""), edit["mask"])

        return array_join(transform("edits", build_segment), "")

    # Split the text once, so the cost of each slice depends on its length rather than its offset.
    head = transform(array(split("text", "")), apply_edits)[0]
    redacted = concat(head, substr("text", col("tail") + 1))
    return join_to_documents(select_keyed_texts(docs), edits, TEXT_KEY).select(
        "doc_id", when(isnull("edits"), col("text")).otherwise(redacted).alias("text")
    )


def _locate_matches(texts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Return the `kind`, `value` and offsets of each regex match.

    Offsets are running sums of the lengths of the matches and of the gaps between them.
    """

    def explode_matches(kind: str) -> DataFrame:
        values = regexp_extract_all("text", lit(patterns[kind]), 0).alias("value")
        zipped = arrays_zip(split("text", patterns[kind]).alias("gap"), values)
        return texts.select(*TEXT_KEY, "count", posexplode(zipped)).select(
            *TEXT_KEY,
            "count",
            "pos",
            "col.value",
            lit(kind).alias("kind"),
            F.length("col.gap").alias("gap"),
        )

    match_window = Window.partitionBy(*TEXT_KEY, "kind").orderBy("pos")
    end = F.sum(col("gap") + F.length("value")).over(match_window).cast("int")
    return (
        reduce(DataFrame.union, map(explode_matches, patterns))
        .withColumn("end", end)
        .filter(col("value").isNotNull())
        .withColumn("start", col("end") - F.length("value"))
    )


def _extract_entities(candidate_docs: DataFrame) -> DataFrame:
    """Return the valid matches, each with a normalised `entity` key."""
    kind = col("kind")
    digits = regexp_replace("value", "[^0-9]", "")
    is_valid = (
        when(
            kind == "ip",
            forall(split("value", r"\."), lambda octet: octet.rlike(_IP_OCTET_PATTERN)),
        )
        .when(kind == "card", F.length(digits).between(13, 19) & _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )
    normalised = when(kind.isin("card", "phone"), digits).otherwise(lower("value"))
    return (
        _locate_matches(candidate_docs, PATTERNS)
        .filter(is_valid)
        .withColumn("entity", concat_ws(":", kind, normalised))
        .select(*TEXT_KEY, "count", "kind", "start", "end", "entity")
    )


def _find_disclosing_terms(
    texts: DataFrame,
    candidate_docs: DataFrame,
    entities: DataFrame,
    policy: RedactionPolicy,
) -> DataFrame:
    """Return, per document, each `term` that discloses one of its entities, with its `mask`."""
    exploded_term = explode(array_distinct(_extract_terms(col("text")))).alias("term")
    stem = left("term", lit(policy.kept_letters)).alias("stem")
    information_content = -log(col("with_entity") / max(texts.count(), 1))

    def is_disclosing(joint_count: Column, frequency_col: str) -> Column:
        mutual_information = log(joint_count / col(frequency_col)) + information_content
        return mutual_information > policy.max_disclosure * information_content

    term_counts = materialize(
        texts.select(exploded_term).groupBy("term").agg(count("*").alias("with_term"))
    )
    frequent_entities = materialize(
        _find_frequent_entities(entities, policy.min_support)
    )
    entity_docs = join_to_documents(
        candidate_docs, frequent_entities.select(TEXT_KEY), TEXT_KEY, "left_semi"
    )
    terms = materialize(entity_docs.select(*TEXT_KEY, exploded_term))

    # A pair's co-occurrence count is at most the smaller of its two document frequencies. Prune
    # pairs before counting if even that upper bound would not exceed the disclosure threshold.
    frequent_terms = skew_aware_join(
        terms, term_counts.filter(col("with_term") >= policy.min_support), "term"
    )
    candidate_pairs = frequent_terms.join(frequent_entities, TEXT_KEY).filter(
        is_disclosing(least("with_entity", "with_term"), "with_term")
    )
    disclosing_pairs = materialize(
        candidate_pairs.groupBy("entity", "term", "with_entity", "with_term")
        .agg(F.sum("count").alias("together"))
        .filter(col("together") >= policy.min_support)
        .filter(is_disclosing(col("together"), "with_term"))
        .select("entity", "term", stem, "with_entity")
    )

    # Stem counts include every term with that prefix, even terms that are not disclosing.
    stem_counts = materialize(
        term_counts.groupBy(stem)
        .agg(F.sum("with_term").alias("with_stem"))
        .join(disclosing_pairs.select("stem").distinct(), "stem")
    )
    stem_pairs = materialize(
        skew_aware_join(terms.select(*TEXT_KEY, stem), stem_counts, "stem")
        .join(frequent_entities, TEXT_KEY)
        .groupBy("entity", "stem", "with_stem")
        .agg(F.sum("count").alias("stem_together"))
    )
    has_stem = F.length("term") > policy.kept_letters
    can_generalise = has_stem & ~is_disclosing(col("stem_together"), "with_stem")
    mask_decisions = skew_aware_join(
        disclosing_pairs, stem_pairs, ["entity", "stem"]
    ).select("entity", "term", can_generalise.alias("generalise"))

    mask = when(bool_and("generalise"), concat(stem, lit("*"))).otherwise("[REMOVED]")
    terms_to_mask = skew_aware_join(
        candidate_pairs, materialize(mask_decisions), ["entity", "term"]
    )
    return terms_to_mask.groupBy(*TEXT_KEY, "term").agg(mask.alias("mask"))


def _find_frequent_entities(entities: DataFrame, min_support: int) -> DataFrame:
    """Return each document's entities with document frequency `with_entity` >= `min_support`."""
    doc_entities = entities.select(*TEXT_KEY, "count", "entity").distinct()
    entity_counts = materialize(
        doc_entities.groupBy("entity")
        .agg(F.sum("count").alias("with_entity"))
        .filter(col("with_entity") >= min_support)
    )
    return skew_aware_join(doc_entities, entity_counts, "entity", skewed_like=entities)


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        value = digit.try_cast("int") * (position % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    values = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(values, lit(0), lambda acc, value: acc + value) % 10 == 0


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(_fold_case(text), lit(_TERM_PATTERN), 0)


def _fold_case(text: Column | str) -> Column:
    """Lowercase text and normalise Greek final sigma, as lowercasing sigma is context-dependent."""
    return replace(lower(text), lit("ς"), lit("σ"))
