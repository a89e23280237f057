"""Document quality filters based on per-language references, using only built-in Spark functions.

Each document is summarized by two histograms: characters by class, and words binned into a
language's most frequent words plus an "other" bin. Each is compared with a
:class:`LanguageReference` by Jensen-Shannon distance, which ranges from 0 (identical) to 1
(disjoint). Symbol strings, all-caps text and keyword lists are far from every language. Two base
rules apply first: a minimum word count and a maximum share of repeated words.
"""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    desc,
    explode,
    from_json,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    log2,
    map_entries,
    map_from_entries,
    map_keys,
    map_values,
    octet_length,
    regexp_replace,
    replace,
    row_number,
    sequence,
    shiftright,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from grantbook.llm.documents import WORD_PATTERN, text_or_empty, split_words
from grantbook.llm.expressions import let, with_struct_fields
from grantbook.operators.joins import skew_join
from grantbook.sources.scratch import materialize, temporary_copy

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
COMMON_WORDS = 20

# The bins of the character histogram, in order.
CHARACTER_CLASSES = (
    "white space",
    "small letters",
    "capitals",
    "digits",
    "punctuation",
    "others",
)
_CHARACTER_CLASS_PATTERNS = (
    r"\x20\x09-\x0D",
    r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r""".,;:?¿¡'"…。、，；：？\p{Pd}\p{Pi}\p{Pf}()""",
)
_ALPHABETIC_PATTERN = r"\A[\p{L}\p{M}]+\z"

# A reference whose common words total less than this share is uninformative: any text is close to
# it. It is therefore applied only to documents in its own language.
MIN_COMMON_WORD_SHARE = 0.1

# The reference of a language below this share of the texts also applies only to that language.
# Otherwise a few mislabeled junk documents would let similar junk pass in every language.
MIN_LANGUAGE_SHARE = 0.001

_RARE_LANGUAGE_REFERENCE_COLUMN = "_own_reference"
_REFERENCE_SCHEMA = (
    "struct<language: string, characters: array<double>, words: map<string, double>>"
)
_POSITION_BITS = (1 << 31) - 1


@dataclass(frozen=True)
class LanguageReference:
    """Relative frequencies of the :data:`CHARACTER_CLASSES` and the top words in a language."""

    language: str | None
    characters: Sequence[float]
    words: dict[str, float]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to be kept.

    Sampling noise puts a short text's histogram far from any reference. Each distance check
    therefore has a minimum length, and allows a squared distance of ``limit**2 + slack / length``.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_character_distance: float = 0.16
    min_characters_to_compare: int = 50
    character_slack: float = 7.0
    max_word_distance: float = 0.22
    min_words_to_compare: int = 20
    word_slack: float = 5.0


def fit_references(
    documents: DataFrame,
    common_words: int = COMMON_WORDS,
    min_language_share: float = 0.0,
) -> list[LanguageReference]:
    """Fit a reference for each ``lang`` with at least ``min_language_share`` of non-empty texts.

    All documents are used. Character shares are medians and common words must be alphabetic, so
    both are robust to a minority of junk documents. A null language gets a reference only if no
    other language reaches :data:`MIN_LANGUAGE_SHARE`.
    """
    reference_table = _reference_table(documents, common_words, min_language_share)
    return _collect_references(reference_table)


def _reference_table(
    documents: DataFrame, common_words: int, min_share: float = 0.0
) -> DataFrame:
    """Return each language's reference fields and its ``share`` of the non-empty texts."""
    texts = documents.select(_language(documents).alias("language"), "text").where(
        "text != ''"
    )
    has_language = isnotnull("language")
    with temporary_copy(_median_character_shares(texts)) as stats:
        languages = stats.withColumn("share", col("n") / stats.agg(F.sum("n")).scalar())
        languages = languages.where(col("share") >= min_share)
        if not languages.where(
            has_language & (col("share") >= MIN_LANGUAGE_SHARE)
        ).isEmpty():
            texts, languages = texts.where(has_language), languages.where(has_language)
        words = _top_word_shares(texts, common_words).withColumnRenamed(
            "language", "spoken"
        )
        joined = languages.join(
            words, col("language").eqNullSafe(col("spoken")), "left"
        )
        words_or_empty = coalesce(
            "words", create_map().cast("map<string, double>")
        ).alias("words")
        return materialize(
            joined.select("language", "characters", words_or_empty, "share"),
            "references",
        )


def _collect_references(reference_table: DataFrame) -> list[LanguageReference]:
    rows = reference_table.select(
        "language", "characters", map_entries("words")
    ).collect()
    references = (
        LanguageReference(name, shares, dict(words)) for name, shares, words in rows
    )
    return sorted(references, key=lambda reference: reference.language or "")


def _language(documents: DataFrame) -> Column:
    return (col("lang") if "lang" in documents.columns else lit(None)).cast("string")


def _median_character_shares(texts: DataFrame) -> DataFrame:
    class_counts = texts.select(
        "language",
        length("text").alias("size"),
        explode(
            array(
                let(_strip_lowercase_and_spaces(col("text")), _count_character_classes)
            )
        ).alias("counts"),
    )
    # Round so that the exact median tracks at most 1,001 distinct values.
    shares = (col("counts")[i] / col("size") for i in range(len(CHARACTER_CLASSES)))
    medians = array(*(F.median(F.round(share, 3)) for share in shares)).alias("medians")
    stats = class_counts.groupBy("language").agg(medians, F.count("*").alias("n"))
    total = _array_sum(col("medians"))
    normalized = transform(
        "medians", lambda median: zeroifnull(try_divide(median, total))
    )
    return stats.select("language", normalized.alias("characters"), "n")


def _top_word_shares(texts: DataFrame, top_n: int) -> DataFrame:
    by_frequency = Window.partitionBy("language").orderBy(
        desc("n"), asc_nulls_first("word")
    )
    # The subtotal row (null word) holds the language's total word count, so it ranks first.
    ranked = (
        texts.select("language", explode(split_words(col("text"))).alias("word"))
        .groupBy("language", "word")
        .count()
        .groupingSets([["language", "word"], ["language"]], "language", "word")
        .agg(F.sum("count").alias("n"))
        .where(isnull("word") | col("word").rlike(_ALPHABETIC_PATTERN))
        .withColumn("rank", row_number().over(by_frequency))
    )
    top_words = (
        ranked.where(col("rank") <= top_n + 1)
        .groupBy("language")
        .agg(
            sort_array(collect_list(struct("rank", "word", "n"))).alias("counts"),
            F.max("n").alias("total"),
        )
    )
    shares = transform(
        F.slice("counts", 2, top_n), lambda x: struct(x["word"], x["n"] / col("total"))
    )
    return top_words.select("language", map_from_entries(shares).alias("words"))


def apply_quality_rules(
    documents: DataFrame,
    references: Sequence[LanguageReference] | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics and pass/fail flags to each row.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points, and
      :data:`SYMBOLS`.
    - ``n_dup_lines``: number of lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a 5-gram that occurs more than once in the text.
    - ``base_failed``: the text has too few words or too many repeated words.
    - ``character_distance``, ``word_distance``: distance to the nearest reference, which tolerates
      a wrong or null ``lang``. Null if the text is too short to compare or there is no reference.
    - ``kept``: the base rules pass and neither distance exceeds its threshold.

    If no references are given, one is fitted per language in ``documents``. References for
    languages below :data:`MIN_LANGUAGE_SHARE` are joined to the rows on ``lang``, which shuffles
    the documents only if there are too many such languages to broadcast. A null or empty text has
    no words and is rejected. Duplicate rows are preserved.
    """
    df, shared_references = _with_references(documents, references)
    return with_struct_fields(
        df, _evaluate_quality_rules(df, shared_references, rules)
    ).drop(_RARE_LANGUAGE_REFERENCE_COLUMN)


def drop_low_quality(
    documents: DataFrame,
    references: Sequence[LanguageReference] | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass :func:`apply_quality_rules`, with the input schema unchanged."""
    df, shared_references = _with_references(documents, references)
    return df.where(_evaluate_quality_rules(df, shared_references, rules)["kept"]).drop(
        _RARE_LANGUAGE_REFERENCE_COLUMN
    )


def _with_references(
    documents: DataFrame, references: Sequence[LanguageReference] | None
) -> tuple[DataFrame, Sequence[LanguageReference]]:
    """Return the documents joined to any rare-language references, and the shared references."""
    if references is not None:
        return documents, references
    reference_table = _reference_table(documents, COMMON_WORDS)
    is_common_language = col("share") >= MIN_LANGUAGE_SHARE
    shared_references = _collect_references(reference_table.where(is_common_language))
    rare_references = reference_table.where(~is_common_language).select(
        col("language").alias("_language"),
        struct("language", "characters", "words").alias(
            _RARE_LANGUAGE_REFERENCE_COLUMN
        ),
    )
    if rare_references.isEmpty():
        return documents, shared_references
    with_join_key = documents.withColumn("_language", _language(documents))
    return (
        skew_join(with_join_key, rare_references, "_language", "left").drop(
            "_language"
        ),
        shared_references,
    )


def _evaluate_quality_rules(
    documents: DataFrame, references: Sequence[LanguageReference], rules: QualityRules
) -> Column:
    common_words = sorted(
        {word for reference in references for word in reference.words}
    )
    text, candidates = text_or_empty(), _candidate_references(
        references, _language(documents)
    )
    rare_ref = (
        col(_RARE_LANGUAGE_REFERENCE_COLUMN)
        if _RARE_LANGUAGE_REFERENCE_COLUMN in documents.columns
        else None
    )
    if rare_ref is not None:
        candidates = when(rare_ref.isNull(), candidates).otherwise(
            concat(candidates, array(rare_ref))
        )

    def is_common(word: Column) -> Column:
        in_shared = word.isin(common_words)
        return (
            in_shared
            if rare_ref is None
            else in_shared | rare_ref["words"][word].isNotNull()
        )

    def evaluate(words: Column, stripped_text: Column) -> Column:
        n_words = F.size(words).cast("long")
        n_characters = length(text)
        metrics = struct(
            n_words.alias("n_words"),
            length(array_join(words, "")).cast("long").alias("word_chars"),
            _count_matching_characters(SYMBOLS, stripped_text)
            .cast("long")
            .alias("n_symbols"),
            _count_duplicate_lines(text).cast("long").alias("n_dup_lines"),
            _count_repeated_words(words).cast("long").alias("n_repeat_words"),
            when(
                n_characters >= max(1, rules.min_characters_to_compare),
                _character_distance(
                    _count_character_classes(stripped_text), n_characters, candidates
                ),
            ).alias("character_distance"),
            when(
                n_words >= max(1, rules.min_words_to_compare),
                _word_distance(words, is_common, candidates),
            ).alias("word_distance"),
        )
        return let(metrics, lambda values: _judge(values, n_characters, rules))

    return let(
        split_words(text),
        lambda words: let(
            _strip_lowercase_and_spaces(text),
            lambda stripped_text: evaluate(words, stripped_text),
        ),
    )


def _judge(metrics: Column, n_characters: Column, rules: QualityRules) -> Column:
    def exceeds_threshold(
        metric_name: str, limit: float, slack: float, size: Column
    ) -> Column:
        max_squared_distance = limit**2 + try_divide(lit(slack), size)
        return coalesce(metrics[metric_name] ** 2 > max_squared_distance, lit(False))

    n_words = metrics["n_words"]
    is_repetitive = 100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    distance_failed = exceeds_threshold(
        "character_distance",
        rules.max_character_distance,
        rules.character_slack,
        n_characters,
    ) | exceeds_threshold(
        "word_distance", rules.max_word_distance, rules.word_slack, n_words
    )
    return metrics.withField("base_failed", base_failed).withField(
        "kept", ~(base_failed | distance_failed)
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        lines_with_words, lambda lines: F.size(lines) - F.size(array_distinct(lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting partial hashes, each packed with its position, leaves few n-grams to compare exactly.
    """

    def get_ngram(start: Column) -> list[Column]:
        # Inside a loop, slice() would copy the whole array each time.
        return [
            words[start],
            *(words[start + offset] for offset in range(1, REPEAT_WINDOW)),
        ]

    def pack_hash(start: Column) -> Column:
        return (
            xxhash64(*get_ngram(start)[::2])
            .bitwiseAND(~_POSITION_BITS)
            .bitwiseOR(start)
        )

    def resolve_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(_POSITION_BITS).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(lit(REPEAT_WINDOW), start - get(starts, i - 1)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    ngram_starts = sequence(lit(0), F.size(words) - REPEAT_WINDOW)
    candidates = _items_with_duplicate_keys(
        transform(ngram_starts, pack_hash), lambda packed: shiftright(packed, 31)
    )
    repeated = _items_with_duplicate_keys(
        transform(candidates, resolve_ngram), lambda ngram: ngram["words"]
    )
    count = let(sort_array(repeated["start"]), count_covered_words)
    return when(F.size(words) > REPEAT_WINDOW, count).otherwise(0)


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. Items must sort by their key first."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(get(sorted_items, i - 1)))
            | (key(item) == key(get(sorted_items, i + 1))),
        )

    return let(sort_array(items), keep_adjacent_duplicates)


def _strip_lowercase_and_spaces(text: Column) -> Column:
    """Remove a-z and spaces, which in most texts leaves few characters to classify."""
    return regexp_replace(text, f"[{string.ascii_lowercase} ]+", "")


def _count_matching_characters(character_class: str, text: Column) -> Column:
    return length(regexp_replace(text, f"[^{character_class}]+", ""))


def _count_character_classes(stripped_text: Column) -> Column:
    """Count the text's characters per class, given its :func:`_strip_lowercase_and_spaces` form."""
    text = text_or_empty()
    spaces = octet_length(text) - octet_length(replace(text, lit(" ")))
    partial_counts = [
        spaces,
        *(
            _count_matching_characters(pattern, stripped_text)
            for pattern in _CHARACTER_CLASS_PATTERNS
        ),
    ]

    def build_histogram(counts: Column) -> Column:
        spaces, whitespace, lowercase, *rest = (
            counts[i] for i in range(len(partial_counts))
        )
        ascii_lowercase = length(text) - length(stripped_text) - spaces
        others = length(stripped_text) - whitespace - lowercase - sum(rest)
        return array(spaces + whitespace, ascii_lowercase + lowercase, *rest, others)

    return let(array(*partial_counts), build_histogram)


def _jensen_shannon_overlap(p: Column, q: Column) -> Column:
    """Return how much a bin with shares ``p`` and ``q`` lowers the JS divergence from 1 bit."""
    bits = p * log2((p + q) / p) + q * log2((p + q) / q)
    return when((p > 0) & (q > 0), bits / 2).otherwise(0.0)


def jensen_shannon_distance(shares: Column, other_shares: Column) -> Column:
    """Compute the distance between two distributions. Bins empty in either may be omitted."""
    return sqrt(
        greatest(
            lit(0.0),
            1 - _array_sum(zip_with(shares, other_shares, _jensen_shannon_overlap)),
        )
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _candidate_references(
    references: Sequence[LanguageReference], language: Column
) -> Column:
    references_json = json.dumps([asdict(reference) for reference in references])
    return F.filter(
        from_json(lit(references_json), f"array<{_REFERENCE_SCHEMA}>"),
        lambda reference: (
            _array_sum(map_values(reference["words"])) >= MIN_COMMON_WORD_SHARE
        )
        | reference["language"].eqNullSafe(language),
    )


def _min_reference_distance(
    references: Column, distance_fn: Callable[[Column], Column]
) -> Column:
    return array_min(transform(references, distance_fn))


def _character_distance(
    counts: Column, n_characters: Column, references: Column
) -> Column:
    return let(
        let(n_characters, lambda total: transform(counts, lambda count: count / total)),
        lambda shares: _min_reference_distance(
            references,
            lambda reference: jensen_shannon_distance(shares, reference["characters"]),
        ),
    )


def _word_distance(
    words: Column, is_common: Callable[[Column], Column], references: Column
) -> Column:
    def append_other_bin(shares: Column) -> Column:
        return let(shares, lambda bins: array_append(bins, 1 - _array_sum(bins)))

    def build_histogram(matches: Column) -> Column:
        def word_share(word: Column) -> Column:
            return (F.size(matches) - F.size(array_remove(matches, word))) / F.size(
                words
            )

        distinct_words = array_distinct(matches)
        return map_from_entries(
            transform(distinct_words, lambda word: struct(word, word_share(word)))
        )

    def compute_distance(histogram: Column, reference: Column) -> Column:
        observed = transform(
            map_keys(reference["words"]), lambda word: zeroifnull(histogram[word])
        )
        expected = map_values(reference["words"])
        return jensen_shannon_distance(
            append_other_bin(observed), append_other_bin(expected)
        )

    return let(
        let(F.filter(words, is_common), build_histogram),
        lambda histogram: _min_reference_distance(
            references, lambda reference: compute_distance(histogram, reference)
        ),
    )
