"""Detect benchmark contamination in documents, including items whose numbers, names or units were changed.

Both sides are normalized to *templates*: lowercase tokens with each number, name and unit replaced by a typed slot.
Sliding windows (n-grams) of the templates are joined on their hashes. A match counts if it is long enough and its slots
are consistent, meaning a value repeated in the item has the same replacement throughout. Texts are never shuffled.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    least,
    lit,
    lower,
    posexplode,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
    zip_with,
)

from stayfill.llm.expressions import find_all
from stayfill.llm.tables import (
    DOCUMENT_KEY,
    null_safe_join,
    prepare_join_side,
    select_keyed_texts,
    possible_matches,
    exclude_documents,
)

# English number words, and common units of money, length, weight, volume and time.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
dozen""".split()
_COUNTABLE_UNITS = """dollar cent euro pound millimeter centimeter meter kilometer millimetre centimetre metre kilometre
yard mile milligram gram kilogram ounce ton milliliter liter millilitre litre gallon pint second minute hour day week
month year degree""".split()
UNITS = [
    *"$ € £ ¥ % percent usd eur gbp yen".split(),
    *"mm cm km inch inches foot feet ft mg kg lb lbs oz ml mph kph sec min hr".split(),
    *_COUNTABLE_UNITS,
    *(f"{unit}s" for unit in _COUNTABLE_UNITS),
]

_TOKEN_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+|[$€£¥%]"
# A token is encoded as the hash of its lowercase form, with the token type in the low bits.
_TYPE_BITS = 2
_FIXED, _NUMBER, _UNIT, _NAME = range(4)
# A window with fewer fixed words would match any list of names or numbers, so it must match verbatim.
_MIN_FIXED_WORDS = 3
_PAIR_KEY = [*DOCUMENT_KEY, "item_id", "item_hash", "item_tokens"]


def encode_template(tokens: Column) -> Column:
    """Encode an array of tokens as type-tagged hashes. Mixed-case words are treated as names."""

    def encode_token(token: Column, lowercase: Column) -> Column:
        unit_or_number = when(lowercase.isin(UNITS), _UNIT).otherwise(_NUMBER)
        token_type = (
            when(
                lowercase.isin(NUMBER_WORDS + UNITS) | lowercase.between("0", ":"),
                unit_or_number,
            )
            .when((lowercase != token) & (upper(token) != token), _NAME)
            .otherwise(_FIXED)
        )
        return shiftleft(xxhash64(lowercase), _TYPE_BITS) + token_type

    return zip_with(tokens, transform(tokens, lambda token: lower(token)), encode_token)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_consistency: float = 0.8,
    min_item_tokens: int = 5,
) -> DataFrame:
    """Find all pairs of a document and a ``benchmark`` item (``item_id``, ``text``) that share a template window.

    Returns the document key, ``item_id``, ``item_tokens``, ``matched_tokens`` (tokens covered by shared windows),
    ``verbatim_tokens`` (tokens covered by identical windows, ignoring case and punctuation), ``changed_slots``,
    ``slot_consistency`` (the fraction of matched slots holding the most frequent replacement of their value) and
    ``contaminated`` (at least ``min_tokens`` tokens or the whole item matched, verbatim or with consistent slots).

    Items shorter than the window must match in full. Items that are null or have fewer than ``min_item_tokens`` tokens
    are skipped as too generic. Duplicate rows on either side produce a single pair.
    """
    item_templates = _build_item_templates(benchmark, window, min_item_tokens)
    widths = sorted(
        width for (width,) in item_templates.select("width").distinct().collect()
    ) or [window]
    item_columns = [
        "item_id",
        "item_hash",
        "item_tokens",
        "position",
        col("words").alias("item_words"),
        "slots",
    ]
    item_windows = prepare_join_side(
        _explode_windows(item_templates, widths).select("key", *item_columns)
    )
    doc_templates = _with_templates(select_keyed_texts(docs)).withColumn(
        "width", explode(lit(widths))
    )
    doc_windows = _explode_windows(doc_templates, widths).select(
        *DOCUMENT_KEY, "key", col("position").alias("doc_position"), "words"
    )
    window_matches = possible_matches(doc_windows, item_windows, "key").join(
        item_windows, "key"
    )

    token_pairs = arrays_zip("item_words", "words", "slots")
    aligned_tokens = (
        window_matches.select(
            *_PAIR_KEY,
            "position",
            (col("doc_position") - col("position")).alias("shift"),
            (col("item_words") == col("words")).alias("verbatim"),
            posexplode(token_pairs).alias("index", "token"),
        )
        .withColumn("place", col("position") + col("index"))
        .groupBy(*_PAIR_KEY, "shift", "place", "token.item_words", "token.words")
        .agg(F.max("verbatim").alias("verbatim"), F.max("token.slots").alias("is_slot"))
    )
    # Partition by shift, since each occurrence of an item in a document may fill the slots differently.
    by_item_word = Window.partitionBy(*_PAIR_KEY, "shift", "item_words")
    replacement_count = count("*").over(
        Window.partitionBy(*_PAIR_KEY, "shift", "item_words", "words")
    )
    is_most_frequent = (
        col("words") == F.max(struct("votes", "words")).over(by_item_word)["words"]
    )
    position_flags = (
        aligned_tokens.repartition(*_PAIR_KEY)
        .withColumn("votes", replacement_count)
        .withColumn("agrees", is_most_frequent)
        .groupBy(*_PAIR_KEY, "place")
        .agg(
            *(F.max(name).alias(name) for name in ("verbatim", "is_slot", "agrees")),
            F.min(col("item_words") != col("words")).alias("changed"),
        )
    )
    consistency = try_divide(
        count_if(col("is_slot") & col("agrees")), count_if("is_slot")
    )
    pair_stats = position_flags.groupBy(*_PAIR_KEY).agg(
        count("*").alias("matched_tokens"),
        count_if("verbatim").alias("verbatim_tokens"),
        count_if("changed").alias("changed_slots"),
        coalesce(consistency, lit(1.0)).alias("slot_consistency"),
    )
    required_tokens = least("item_tokens", lit(min_tokens))
    is_template_match = (col("matched_tokens") >= required_tokens) & (
        col("slot_consistency") >= min_consistency
    )
    return pair_stats.drop("item_hash").withColumn(
        "contaminated", is_template_match | (col("verbatim_tokens") >= required_tokens)
    )


def flag_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` (benchmark items found) and the longest match per input row.

    The longest match is given by ``item_id`` (smallest on ties), ``matched_tokens`` and ``changed_slots``, all null for
    a clean document. Null and empty texts are clean, IDs may be null or duplicated, and other columns are ignored.
    """
    longest_match = F.min(
        struct(-col("matched_tokens"), "item_id", "matched_tokens", "changed_slots")
    )
    contaminated_pairs = find_benchmark_matches(docs, benchmark).filter("contaminated")
    doc_stats = contaminated_pairs.groupBy(*DOCUMENT_KEY).agg(
        count("*").alias("n_items"), longest_match.alias("longest")
    )
    return null_safe_join(
        select_keyed_texts(docs).drop("text"), doc_stats, DOCUMENT_KEY
    ).select(
        "doc_id",
        isnotnull("n_items").alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "longest.item_id",
        "longest.matched_tokens",
        "longest.changed_slots",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns of the remaining rows."""
    return exclude_documents(
        docs,
        find_benchmark_matches(docs, benchmark)
        .filter("contaminated")
        .select(*DOCUMENT_KEY),
    )


def _with_templates(df: DataFrame) -> DataFrame:
    tokenized = df.withColumn("tokens", find_all(col("text"), _TOKEN_PATTERN)).drop(
        "text"
    )
    return tokenized.withColumn("template", encode_template(col("tokens")))


def _build_item_templates(
    benchmark: DataFrame, window: int, min_item_tokens: int
) -> DataFrame:
    items = _with_templates(
        benchmark.select(
            "item_id", xxhash64("text").alias("item_hash"), "text"
        ).distinct()
    )
    items_with_sizes = items.withColumns(
        {"item_tokens": size("tokens"), "width": least(size("tokens"), lit(window))}
    )
    return items_with_sizes.filter(col("item_tokens") >= max(min_item_tokens, 1))


def _explode_windows(templates: DataFrame, widths: list[int]) -> DataFrame:
    """Explode each row into windows of ``width`` tokens with ``position``, hash ``key``, ``words`` and ``slots`` mask.

    Windows keyed by template are also emitted keyed by their literal words, because name detection is case-sensitive.
    """
    position = col("position")
    width = col("width")
    codes = [col("template")[position + index] for index in range(max(widths))]
    codes = [
        code if index < min(widths) else when(index < width, code)
        for index, code in enumerate(codes)
    ]
    token_types = [code.bitwiseAND((1 << _TYPE_BITS) - 1) for code in codes]
    fixed_count = reduce(
        add, (when(token_type == _FIXED, 1).otherwise(0) for token_type in token_types)
    )
    verbatim_key = xxhash64(
        *(shiftleft(shiftright(code, _TYPE_BITS), _TYPE_BITS) for code in codes)
    )
    template_key = xxhash64(
        *(
            when(token_type == _FIXED, code).otherwise(token_type)
            for code, token_type in zip(codes, token_types)
        )
    )
    key_variants = when(
        col("fixed").between(_MIN_FIXED_WORDS, width - 1), lit([False, True])
    ).otherwise(lit([False]))
    return (
        templates.select("*", posexplode("template").alias("position", "code"))
        .filter(position + width <= size("template"))
        .withColumn("fixed", fixed_count)
        .withColumn("with_slots", explode(key_variants))
        .withColumns(
            {
                "key": when(col("with_slots"), template_key).otherwise(verbatim_key),
                "words": split(
                    lower(array_join(F.slice("tokens", position + 1, width), " ")), " "
                ),
                "slots": F.slice(
                    array(*(token_type != _FIXED for token_type in token_types)),
                    1,
                    width,
                ),
            }
        )
    )
