"""PII redaction, including terms that indirectly disclose PII (Sánchez and Batet, "C-sanitized", 2016).

The protected entities are the addresses and numbers detected by ``pii_patterns``. Masking an entity is not enough if a
name or handle that always co-occurs with it remains. The information content of an entity is ``-log p(entity)``, and a
term discloses ``PMI(entity; term)`` of it. Both are estimated from corpus-wide document frequencies. A term that fully
discloses an entity is removed, and one that discloses most of it is generalised to the entity's kind.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    flatten,
    get,
    inline,
    isnotnull,
    lit,
    log,
    lower,
    map_from_entries,
    regexp_replace,
    repeat,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
)

from stayfill.llm import pii_patterns
from stayfill.llm.expressions import (
    TERM_PATTERN,
    TERM_CHARACTER,
    bigrams,
    find_all,
    let,
)
from stayfill.llm.tables import (
    DOCUMENT_KEY,
    null_safe_join,
    prepare_join_side,
    select_keyed_texts,
    possible_matches,
)
from stayfill.operators.tables import with_column_evaluated_once
from stayfill.runtime import checkpoint_to_parquet

REVEALING_KIND = "revealing"
# Matches the alphanumeric runs at either end of a context window, which may be truncated terms.
_BOUNDARY_TERMS_PATTERN = rf"\A{TERM_PATTERN}|(?<!{TERM_CHARACTER}){TERM_CHARACTER}++\z"


@dataclass(frozen=True)
class DisclosureRule:
    """Thresholds for deciding whether a term reveals an entity.

    ``generalise_from`` and ``remove_from`` are fractions of the entity's information content. A term co-occurs with an
    entity if it appears within ``reach`` characters of it. The pair must co-occur in at least ``min_support`` unrelated
    texts; otherwise every word of a single text, however often duplicated, would appear to reveal its entities.
    """

    generalise_from: float = 0.95
    remove_from: float = 1.0
    min_support: int = 3
    reach: int = 80


def sanitise(docs: DataFrame, rule: DisclosureRule = DisclosureRule()) -> DataFrame:
    """Detect and redact PII and revealing terms in every document.

    Returns one row per input row: ``row`` (a struct of all input columns, whatever their names), ``base`` (the PII
    spans), ``terms`` (the spans of revealing terms outside the PII spans, sorted by kind and position) and the
    sanitised ``text``. PII is replaced with a placeholder such as ``[EMAIL]``, a generalised term with one such as
    ``[EMAIL_RELATED]``, and a removed term with an empty string. Null or empty text has no spans and is unchanged.
    Ids may be null or non-unique, and duplicate rows get identical results.
    """
    revealing_terms = prepare_join_side(
        find_revealing_terms(docs, rule).select("term", "kind")
    )
    terms_by_document = (
        possible_matches(_explode_document_terms(docs), revealing_terms, "term")
        .join(revealing_terms, "term")
        .groupBy(*DOCUMENT_KEY)
        .agg(map_from_entries(collect_set(struct("term", "kind"))).alias("risky"))
    )
    df = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    df = null_safe_join(df, prepare_join_side(terms_by_document), DOCUMENT_KEY)
    text = col("row.text")
    df = with_column_evaluated_once(df, "base", pii_patterns.find_pii_spans(text))

    masked_text = pii_patterns.replace_spans(
        text, col("base"), lambda kind, length: repeat(lit(" "), length)
    )
    term_spans = let(
        masked_text,
        lambda masked: pii_patterns.find_spans(
            masked, TERM_PATTERN, lambda term: col("risky")[lower(term)]
        ),
    )
    df = with_column_evaluated_once(
        df,
        "terms",
        when(isnotnull("risky"), sort_array(term_spans)).otherwise(
            pii_patterns.empty_spans()
        ),
    )
    sanitised = pii_patterns.replace_spans(
        text, concat("base", "terms"), lambda kind, length: _placeholder(kind)
    )
    return df.select("row", "base", "terms", sanitised.alias("text"))


def sanitise_documents(
    docs: DataFrame, rule: DisclosureRule = DisclosureRule()
) -> DataFrame:
    """Sanitise ``text``, keeping all rows and columns. Recompute ``n_chars``, if present, where the text changed."""
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        n_chars = when(col("text") != col("row.text"), F.length("text")).otherwise(
            col("row.n_chars")
        )
        updated_columns["n_chars"] = n_chars
    return sanitise(docs, rule).select(
        *(
            updated_columns.get(name, col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def find_revealing_terms(
    docs: DataFrame, rule: DisclosureRule = DisclosureRule()
) -> DataFrame:
    """Return each lowercase ``term`` that meets a threshold, with its maximum ``disclosure`` and span ``kind``."""
    pairs = checkpoint_to_parquet(_find_candidate_pairs(docs, rule))
    term_counts = (
        possible_matches(_explode_document_terms(docs), pairs, "term")
        .groupBy("term")
        .agg(count("*").alias("with_term"))
    )
    max_disclosures = (
        null_safe_join(pairs, term_counts, ["term"], "inner")
        .select("term", "kind", _disclosure_score(col("with_term")).alias("disclosure"))
        .filter(col("disclosure") >= rule.generalise_from)
        .groupBy("term")
        .agg(F.max(struct("disclosure", "kind")).alias("most"))
    )
    generalised_kind = concat("most.kind", lit("_related"))
    kind = when(col("most.disclosure") >= rule.remove_from, REVEALING_KIND).otherwise(
        generalised_kind
    )
    return max_disclosures.select("term", "most.disclosure", kind.alias("kind"))


def _find_candidate_pairs(docs: DataFrame, rule: DisclosureRule) -> DataFrame:
    """Return the entity-term pairs that meet the minimum support and could reach a disclosure threshold.

    In a larger corpus, more common words gain support by chance. A term's document frequency is at least the pair's
    co-occurrence count plus one for every other near-duplicate family in which it co-occurs with any entity. This
    lower bound prunes common words without counting them across the whole corpus.
    """
    mentions = checkpoint_to_parquet(_extract_mentions(docs, rule.reach))
    entities = mentions.groupBy("kind", "entity").agg(
        log(docs.count() / count("*")).alias("information")
    )
    cooccurrences = mentions.withColumn("term", explode("context"))
    family_counts = cooccurrences.groupBy("term").agg(
        count_distinct("family").alias("families")
    )
    pairs = (
        cooccurrences.groupBy("kind", "entity", "term")
        .agg(count("*").alias("together"), count_distinct("family").alias("support"))
        .filter(col("support") >= rule.min_support)
    )
    pair_stats = null_safe_join(
        null_safe_join(pairs, entities, ["kind", "entity"], "inner"),
        family_counts,
        ["term"],
        "inner",
    )
    min_doc_frequency = col("together") + col("families") - col("support")
    return pair_stats.filter(
        _disclosure_score(min_doc_frequency) >= rule.generalise_from
    )


def _disclosure_score(doc_frequency: Column) -> Column:
    """Return PMI divided by information content, or null if the entity is in every document (zero information)."""
    return try_divide(
        col("information") + log(col("together") / doc_frequency), col("information")
    )


def _extract_terms(text: Column) -> Column:
    return array_distinct(find_all(lower(text), TERM_PATTERN))


def _explode_document_terms(docs: DataFrame) -> DataFrame:
    return select_keyed_texts(docs).select(
        *DOCUMENT_KEY, explode(_extract_terms(col("text"))).alias("term")
    )


def _extract_mentions(docs: DataFrame, context_chars: int) -> DataFrame:
    """Return one row per document and entity, with its context terms. Near-duplicates usually share a ``family``."""
    text = col("text")

    def build_mention(chars: Column, span: Column) -> Column:
        context_text = array_join(
            F.slice(
                chars, span.start + 1, span.end - span.start + 2 * (context_chars + 1)
            ),
            "",
        )
        is_number = span.kind.isin("card", "phone")
        value = when(is_number, pii_patterns.extract_digits(span.value)).otherwise(
            lower(span.value)
        )
        context = _extract_terms(
            regexp_replace(context_text, _BOUNDARY_TERMS_PATTERN, "")
        )
        return struct(
            span.kind.alias("kind"),
            xxhash64(value).alias("entity"),
            context.alias("context"),
        )

    padding = lit(" " * (context_chars + 1))
    padded_chars = split(concat(padding, text, padding), "")
    mentions = let(
        padded_chars,
        lambda chars: transform("base", lambda span: build_mention(chars, span)),
    )
    minhash = array_min(
        transform(
            bigrams(bigrams(find_all(lower(text), TERM_PATTERN))),
            lambda shingle: xxhash64(shingle),
        )
    )
    with_spans = with_column_evaluated_once(
        docs.select("text"), "base", pii_patterns.find_pii_spans(text)
    )
    with_family = with_column_evaluated_once(
        with_spans.filter(size("base") > 0), "family", coalesce(minhash, xxhash64(text))
    )
    return with_family.select(
        "family", inline(let(sort_array(mentions), _merge_mentions_by_entity))
    )


def _merge_mentions_by_entity(mentions: Column) -> Column:
    """Merge mentions of the same entity by taking the union of their context terms. The input must be sorted."""

    def is_entity_boundary(index: Column) -> Column:
        current = get(mentions, index)
        previous = get(mentions, index - 1)
        return ~(
            current.kind.eqNullSafe(previous.kind)
            & current.entity.eqNullSafe(previous.entity)
        )

    def merge_group(start: Column, end: Column) -> Column:
        contexts = F.slice(mentions, start + 1, end - start)["context"]
        return mentions[start].withField("context", array_distinct(flatten(contexts)))

    def merge_all_groups(bounds: Column) -> Column:
        return transform(
            F.slice(bounds, 2, size(bounds)),
            lambda end, index: merge_group(bounds[index], end),
        )

    return let(
        F.filter(sequence(lit(0), size(mentions)), is_entity_boundary), merge_all_groups
    )


def _placeholder(kind: Column) -> Column:
    return when(kind == REVEALING_KIND, "").otherwise(
        concat(lit("["), upper(kind), lit("]"))
    )
