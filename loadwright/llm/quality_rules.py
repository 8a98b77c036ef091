"""Count-based and distribution-based quality rules, implemented with native DataFrame operations only.

Prose in a given language has stable proportions of letters, whitespace and punctuation, and stable frequencies of its
most common words. Each document's character and word histograms are compared with its language's reference histograms
using Jensen-Shannon distance. All-caps text, markup, keyword lists and repetitive text show up as outliers.

The references are estimated from the corpus in two passes: an initial estimate identifies the typical documents, and
only those form the final reference, so junk does not bias it. The texts are scanned twice, once to find the common
words and once to compute metrics, and are never shuffled.
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    array_size,
    asc,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode_outer,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from loadwright.errors import ConfigurationError
from loadwright.functions.columns import bind, is_true
from loadwright.llm.words import split_at_white_space
from loadwright.operators.joins import lookup_side
from loadwright.operators.ordering import get_top_n_per_group
from loadwright.workspace import checkpoint

SYMBOLS = "#*$%&|<>"

# In an n-gram hash, each word's hash loses one of its 64 bits for every word that follows it.
MAX_REPEAT_WINDOW = 16

_LOW_32_MASK = 2**32 - 1

# The character histogram also has bins for whitespace, non-uppercase letters and all other characters.
_RARER_CLASSES = (r"\p{Lu}", r"\p{N}", r".,;:'\"()\-", "!?", SYMBOLS)

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules.

    A document fails outright if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of them
    are in duplicate n-grams of length ``repeat_window``. Otherwise the result depends on its distances (0 to 1).

    Two safeguards protect short texts from sampling noise. A histogram is checked only if the text reaches
    ``min_characters`` or ``min_histogram_words`` respectively, and each threshold is widened by ``noise_allowance``
    times the divergence expected by chance at that word count. Distance checks are skipped for languages with fewer
    than ``min_reference_words`` reference words.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    common_words: int = 16
    max_character_distance: float = 0.15
    max_word_distance: float = 0.18
    min_characters: int = 100
    min_histogram_words: int = 50
    noise_allowance: float = 2.0
    min_reference_words: int = 1000

    def __post_init__(self) -> None:
        if not 1 <= self.repeat_window <= MAX_REPEAT_WINDOW:
            raise ConfigurationError(
                f"the repeat window must have 1 to {MAX_REPEAT_WINDOW} words"
            )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and evaluate the rules for each row, based on its ``text`` and ``lang``.

    Returns ``doc_id``, the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``,
    ``base_failed`` for the count-based rules, ``kept``, ``character_distance`` and ``word_distance``. A distance is
    null when the text or its reference is too small. The word distance is also null when ``lang`` is null, since those
    rows may be in any language.

    Null text is treated as empty and fails, and long texts are not truncated. Rows with null or duplicate ids are
    evaluated too. Words are compared by 64-bit hash, which also breaks frequency ties when selecting common words.
    Other columns are ignored; empty input returns no rows.
    """
    language = coalesce(col("lang").cast("string"), lit("")).alias("lang")
    texts = docs.select(
        "doc_id", language, coalesce(col("text").cast("string"), lit("")).alias("text")
    )
    with_common_words = texts.join(
        lookup_side(_find_common_words(texts, rules.common_words)), "lang", "left"
    )
    metrics_df = checkpoint(_compute_text_metrics(with_common_words, rules))
    candidates_df = metrics_df.where(~col("base_failed"))
    scored_df = _with_distances(
        metrics_df,
        _filter_typical_documents(_with_distances(candidates_df, candidates_df, rules)),
        rules,
    )

    def is_outlier(name: str, threshold: float) -> Column:
        expected_divergence = try_divide(
            size(f"{name}_counts") - 1, 8 * math.log(2) * col("n_words")
        )
        return is_true(
            col(f"{name}_distance")
            > sqrt(threshold**2 + rules.noise_allowance * expected_divergence)
        )

    distance_failed = is_outlier(
        "character", rules.max_character_distance
    ) | is_outlier("word", rules.max_word_distance)
    passes_rules = (~col("base_failed") & ~distance_failed).alias("kept")
    return scored_df.select(
        "doc_id",
        *_COUNT_COLUMNS,
        "base_failed",
        passes_rules,
        "character_distance",
        "word_distance",
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the square root of the base-2 Jensen-Shannon divergence of two count arrays. Neither may be all zeros."""

    def normalize(counts: Column) -> Column:
        return bind(
            _total(counts), lambda total: transform(counts, lambda count: count / total)
        )

    def compute_kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    terms = zip_with(
        normalize(left),
        normalize(right),
        lambda p, q: (compute_kl_term(p, q) + compute_kl_term(q, p)) / 2,
    )
    return sqrt(F.abs(_total(terms)))


def _find_common_words(texts: DataFrame, top_n: int) -> DataFrame:
    """Return the hashes of the ``top_n`` words by document frequency for each ``lang``, in the column ``common``."""
    doc_words = texts.select(
        "lang",
        array_distinct(_hash_words(split_at_white_space(col("text")))).alias("hashes"),
    )
    # Use explode_outer: with explode, Spark would recompute the hashes to filter out empty arrays.
    doc_frequencies = (
        doc_words.select("lang", explode_outer("hashes").alias("hash"))
        .groupBy("lang", "hash")
        .count()
    )
    top_words = get_top_n_per_group(
        doc_frequencies.where("hash IS NOT NULL"),
        ["lang"],
        [desc("count"), asc("hash")],
        top_n,
    )
    return top_words.groupBy("lang").agg(
        sort_array(collect_list("hash")).alias("common")
    )


def _hash_words(words: Column) -> Column:
    return array_remove(
        transform(words, lambda word: xxhash64(word)), xxhash64(lit(""))
    )


def _compute_text_metrics(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the counts and histograms for each text.

    Spark interprets lambda bodies instead of generating code, so the work is split into a chain of codegen projections.
    """
    # Stripping the most common characters leaves a short string that is cheap to rescan.
    stripped_text = regexp_replace(
        "text", f"[{string.ascii_lowercase}{string.whitespace}]+", ""
    )
    df = texts.select(
        "doc_id",
        "lang",
        "common",
        length("text").alias("n_chars"),
        split_at_white_space(col("text")).alias("pieces"),
        F.filter(split("text", "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        regexp_replace(stripped_text, r"[\p{L}\p{M}&&[^\p{Lu}]]+", "").alias("unusual"),
    )
    rare_class_counts = [
        length(regexp_replace("unusual", f"[^{char_class}]+", ""))
        for char_class in _RARER_CLASSES
    ]
    df = df.withColumns(
        {
            "word_chars": col("n_chars") - size("pieces") + 1,
            "n_dup_lines": size("lines") - size(array_distinct("lines")),
            "hashes": _hash_words(col("pieces")),
            "rarer": array(*rare_class_counts),
            "unusual": length("unusual"),
        }
    )
    df = _with_repeat_words(
        df.withColumn("n_words", size("hashes")), rules.repeat_window
    )
    non_match_counts = (
        array_size(array_remove("hashes", get("common", i)))
        for i in range(rules.common_words)
    )
    df = df.withColumn(
        "hits",
        array(
            *(coalesce(col("n_words") - count, lit(0)) for count in non_match_counts)
        ),
    )

    spaces = col("n_chars") - col("word_chars")
    non_upper_letters = col("word_chars") - col("unusual")
    other_characters = col("unusual") - _total(col("rarer"))
    other_words = col("n_words") - _total(col("hits"))
    df = df.withColumn("n_symbols", col("rarer")[_RARER_CLASSES.index(SYMBOLS)]).select(
        "doc_id",
        "lang",
        "n_chars",
        *(col(name).cast("bigint") for name in _COUNT_COLUMNS),
        concat(
            array(spaces, non_upper_letters, other_characters.cast("int")), "rarer"
        ).alias("character_counts"),
        concat(array(other_words.cast("int")), "hits").alias("word_counts"),
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return df.withColumn(
        "base_failed", (col("n_words") < rules.min_words) | is_repetitive
    )


def _with_distances(
    metrics_df: DataFrame, reference_docs: DataFrame, rules: QualityRules
) -> DataFrame:
    """Add each document's character and word distances from the per-language histograms of ``reference_docs``."""

    def sum_histograms(name: str, num_bins: int) -> Column:
        return array(*(F.sum(get(f"{name}_counts", i)) for i in range(num_bins))).alias(
            f"{name}_reference"
        )

    def compute_distance(name: str, meets_min_length: Column) -> Column:
        distance = jensen_shannon_distance(
            col(f"{name}_counts"), col(f"{name}_reference")
        )
        return when(meets_min_length & (col("n_words") > 0), distance).alias(
            f"{name}_distance"
        )

    histograms = sum_histograms("character", len(_RARER_CLASSES) + 3), sum_histograms(
        "word", rules.common_words + 1
    )
    references = reference_docs.groupBy("lang").agg(
        F.sum("n_words").alias("total"), *histograms
    )
    references = lookup_side(
        references.where(col("total") >= max(rules.min_reference_words, 1))
    )
    return metrics_df.join(references, "lang", "left").select(
        *metrics_df.columns,
        compute_distance("character", col("n_chars") >= rules.min_characters),
        compute_distance(
            "word", (col("n_words") >= rules.min_histogram_words) & (col("lang") != "")
        ),
    )


def _filter_typical_documents(scored_df: DataFrame) -> DataFrame:
    """Keep documents whose character distance is at most the mean for their language."""
    distance = F.round(col("character_distance") * 10**6).cast("bigint")
    averages = lookup_side(
        scored_df.groupBy("lang").agg(avg(distance).alias("average"))
    )
    return scored_df.join(averages, "lang").where(distance <= col("average"))


def _with_repeat_words(df: DataFrame, window: int) -> DataFrame:
    """Add ``n_repeat_words``, the number of words covered by duplicate n-grams of length ``window`` in each text.

    Integers sort much faster than structs, so the first sort packs the high 32 bits of each n-gram hash and its
    position into one bigint. Only n-grams with a duplicate hash prefix are then sorted by their full hash.
    """
    num_ngrams = greatest(col("n_words") - window + 1, lit(0))
    ngram_hashes = col("runs")
    df = df.withColumn(
        "runs", F.slice(_hash_ngrams(col("hashes"), window), 1, num_ngrams)
    )
    packed_keys = transform(
        ngram_hashes,
        lambda ngram_hash, i: coalesce(ngram_hash, lit(0)).bitwiseAND(~_LOW_32_MASK)
        + i,
    )
    df = df.withColumn(
        "halves",
        when(
            size(array_distinct(ngram_hashes)) < size(ngram_hashes),
            sort_array(packed_keys),
        ),
    )

    def with_full_hash(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(_LOW_32_MASK).cast("int")
        return struct(ngram_hashes[start].alias("hash"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        return _total(
            transform(
                starts, lambda start, i: least(start - get(starts, i - 1), lit(window))
            )
        )

    candidates = transform(
        _find_adjacent_duplicates(col("halves"), lambda key: shiftright(key, 32)),
        with_full_hash,
    )
    duplicates = bind(
        sort_array(candidates),
        lambda sorted_ngrams: _find_adjacent_duplicates(
            sorted_ngrams, lambda ngram: ngram["hash"]
        ),
    )
    return df.withColumn(
        "n_repeat_words",
        coalesce(bind(sort_array(duplicates["start"]), count_covered_words), lit(0)),
    )


def _hash_ngrams(hashes: Column, window: int) -> Column:
    """Hash the n-gram of length ``window`` at each position by recursively combining two half-length hashes."""
    if window == 1:
        return hashes
    half_window = math.ceil(window / 2)

    def combine_halves(ngram_hashes: Column) -> Column:
        return transform(
            ngram_hashes,
            lambda ngram_hash, i: shiftleft(ngram_hash, half_window).bitwiseXOR(
                get(ngram_hashes, i + (window - half_window))
            ),
        )

    return bind(_hash_ngrams(hashes, half_window), combine_halves)


def _find_adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that have the same ``key`` as an adjacent element."""

    def is_duplicate(element: Column, i: Column) -> Column:
        return (key(element) == key(get(sorted_array, i - 1))) | (
            key(element) == key(get(sorted_array, i + 1))
        )

    return F.filter(sorted_array, is_duplicate)


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
