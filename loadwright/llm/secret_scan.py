"""Detect secrets with regex patterns and a randomness model, using only native DataFrame operations.

Two first-order character-level Markov chains are trained on labelled strings, one on random strings and one on ordinary
words and identifiers. A long token is flagged as a secret if it is much more likely under the first than the second.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    arrays_zip,
    avg,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    element_at,
    elt,
    explode,
    floor,
    from_json,
    get,
    greatest,
    initcap,
    instr,
    lit,
    log,
    log2,
    lower,
    regexp_extract,
    regexp_extract_all,
    repeat,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from loadwright.functions.columns import bind
from loadwright.operators.frames import evaluate_once
from loadwright.workspace import checkpoint


@dataclass(frozen=True)
class SecretPattern:
    """A detection rule: the leftmost matches of ``pattern`` whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""((?i)password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)
RANDOM_KIND = "random"

MAX_SAMPLE_DOCUMENTS = 200

# Token alphabet. Markov state 0 is the start of a token, and state n is the n-th character of the alphabet.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_ALPHABET = "".join(_CHARACTER_CLASSES)
_CLASS_ENDS = tuple(accumulate(map(len, _CHARACTER_CLASSES), initial=0))
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
_NUM_STATES = len(_ALPHABET) + 1
_SMOOTHING = 0.5

_SPANS_SCHEMA = "array<struct<start:bigint,end:bigint,kind:string>>"

_Predicate = Callable[[Column], Column]


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary) for every character transition.

    A token of at least ``min_length`` characters is classified as random if its mean ratio is at least ``min_ratio``.
    """

    ratios: tuple[float, ...]
    min_length: int = 16
    min_ratio: float = 0.7

    @classmethod
    def train(cls, samples: DataFrame) -> "RandomnessModel":
        """Fit the model on the ``sample`` strings, labelled by the boolean ``is_random``. Rows with a null are skipped.

        Each transition probability is averaged with a character-class estimate, so that words from languages missing
        from the samples are not misclassified as keys. Only the transition table is collected to the driver. With no
        samples, no token is classified as random.
        """
        tokens = explode(
            regexp_extract_all("sample", lit(f"{_TOKEN_CHARACTER}+"), 0)
        ).alias("token")
        transitions = samples.select("is_random", tokens).select(
            "is_random", explode(_transition_indices(col("token"))).alias("step")
        )
        all_transitions = samples.sparkSession.range(
            _NUM_STATES**2, numPartitions=1
        ).select(col("id").alias("step"))
        counts = transitions.unionByName(
            all_transitions, allowMissingColumns=True
        ).groupBy("step")
        counts = counts.agg(
            count_if("is_random").alias("random"),
            count_if(~col("is_random")).alias("ordinary"),
        )
        # A single partition is safe: there is one row per character pair, regardless of the sample size.
        counts = counts.repartition(1)

        source = floor(col("step") / _NUM_STATES)
        target = col("step") % _NUM_STATES
        source_class, target_class = (
            sum((state > end).cast("int") for end in _CLASS_ENDS)
            for state in (source, target)
        )

        def log_probability(count_column: str) -> Column:
            smoothed = col(count_column) + _SMOOTHING
            char_prob = smoothed / F.sum(smoothed).over(Window.partitionBy(source))
            class_pair_mean = avg(smoothed).over(
                Window.partitionBy(source_class, target_class)
            )
            class_prob = (
                class_pair_mean
                / avg(smoothed).over(Window.partitionBy(source_class))
                / _NUM_STATES
            )
            return log((char_prob + class_prob) / 2)

        ratios = counts.select(
            "step", log_probability("random") - log_probability("ordinary")
        ).collect()
        return cls(tuple(ratio for _, ratio in sorted(ratios)))

    def mean_ratio(self, token: Column) -> Column:
        """Return the mean log-likelihood ratio per character of a non-empty token."""
        ratios = from_json(lit(str(list(self.ratios))), "array<double>")
        return aggregate(
            _transition_indices(token), lit(0.0), lambda acc, index: acc + ratios[index]
        ) / F.length(token)


def build_labelled_samples(
    docs: DataFrame, max_documents: int = MAX_SAMPLE_DOCUMENTS
) -> DataFrame:
    """Generate training data for an unlabelled corpus from a deterministic sample of at most ``max_documents`` texts.

    Ordinary samples are the distinct words, identifiers built from them in common naming styles, and runs of a single
    character. Random samples are the values matched by ``SECRET_PATTERNS`` and word digests in common key encodings.
    """
    sampled_ids = (
        docs.select("doc_id").orderBy(xxhash64("doc_id"), "doc_id").limit(max_documents)
    )
    texts = docs.select("doc_id", "text").join(
        broadcast(sampled_ids), "doc_id", "left_semi"
    )
    texts = checkpoint(texts.groupBy("doc_id").agg(F.max("text").alias("text")))

    matches = concat(
        *(
            regexp_extract_all("text", lit(rule.pattern), rule.group)
            for rule in SECRET_PATTERNS
        )
    )
    secrets = texts.select(
        explode(matches).alias("sample"), lit(True).alias("is_random")
    )
    secrets = secrets.where(col("sample").rlike("[0-9].*[0-9]")).distinct()

    pair_matches = regexp_extract_all(
        "text", lit(r"(?<!\S)[A-Za-z]{1,24} [A-Za-z]{1,24}(?=[\s.,])"), 0
    )
    pairs = texts.select(explode(pair_matches).alias("pair")).distinct()
    first, second = (split_part("pair", lit(" "), lit(part)) for part in (1, 2))
    digest = sha2("pair", 256)
    pair_hash = F.abs(F.hash("pair").cast("bigint"))
    base64 = F.base64(unhex(digest))
    number = (pair_hash % 9973).cast("string")
    ordinary_variants = [
        col("pair"),
        concat(first, second),
        concat(first, initcap(second)),
        concat(initcap(first), initcap(second)),
        upper(concat_ws("_", first, second)),
        *(lower(concat_ws(separator, first, second)) for separator in "_-/"),
        concat_ws("_", first, concat(second, number)),
        concat_ws("/", first, number, second),
        concat_ws("-", first, number, pair_hash.cast("string")),
        repeat(substr(lit(_ALPHABET), pair_hash % len(_ALPHABET) + 1, lit(1)), 24),
    ]
    random_variants = [
        digest,
        upper(digest),
        base64,
        translate(base64, "+/", "-_"),
        upper(base64),
        lower(base64),
    ]
    identifiers = pairs.select(
        elt((pair_hash % len(ordinary_variants) + 1).cast("int"), *ordinary_variants),
        lit(False),
    )
    # Keys are several times longer than identifiers, so downsample them to balance the two chains.
    keys = pairs.where(pair_hash % 7 == 0).select(
        elt((pair_hash % len(random_variants) + 1).cast("int"), *random_variants),
        lit(True),
    )
    return secrets.union(identifiers).union(keys)


def find_secret_spans(text: Column, model: RandomnessModel) -> Column:
    """Return all secrets in a text as spans with ``start``, exclusive ``end`` (in code points) and ``kind``.

    Each pattern is matched independently, so spans from different patterns may overlap. A token classified as random is
    included unless a pattern's span contains it. Spans are sorted by start, then by pattern order. Null or empty text
    has no spans, and long text is never truncated. The result depends only on the text, so duplicate rows get the same
    spans and other columns are unaffected.
    """
    text = coalesce(text, lit(""))

    def find_pattern_spans(
        order: int, kind: str, pattern: str, predicate: _Predicate
    ) -> Column:
        def to_span(match: Column) -> Column:
            start = match["end"] - F.length(match["text"])
            return struct(
                start.alias("start"),
                lit(order).alias("order"),
                match["end"].alias("end"),
                lit(kind),
            )

        return transform(
            F.filter(
                _matches(text, pattern, predicate), lambda match: match["accepted"]
            ),
            to_span,
        )

    def make_length_predicate(rule: SecretPattern) -> _Predicate:
        return (
            lambda match: F.length(regexp_extract(match, rule.pattern, rule.group))
            >= rule.min_length
        )

    def is_random(token: Column) -> Column:
        return model.mean_ratio(token) >= model.min_ratio

    detectors = [
        (rule.kind, rule.pattern, make_length_predicate(rule))
        for rule in SECRET_PATTERNS
    ]
    detectors.append(
        (RANDOM_KIND, f"{_TOKEN_CHARACTER}{{{model.min_length},}}", is_random)
    )
    all_spans = concat(
        *(
            find_pattern_spans(order, *detector)
            for order, detector in enumerate(detectors)
        )
    )
    sorted_spans = transform(
        sort_array(all_spans), lambda span: span.dropFields("order")
    ).cast(_SPANS_SCHEMA)

    def drop_covered_tokens(spans: Column, max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: (span["kind"] != RANDOM_KIND) | (span["end"] > max_ends[i]),
        )

    return bind(
        sorted_spans,
        lambda spans: bind(
            _max_preceding_ends(spans),
            lambda max_ends: drop_covered_tokens(spans, max_ends),
        ),
    )


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    placeholder: str = "[SECRET]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each run of overlapping secrets in ``text`` with ``placeholder``, keeping all rows and columns.

    Rows without secrets, including those with null text, are unchanged. In redacted rows, ``length_column`` is set to
    the new length if that column exists.
    """
    text = col("row.text")
    rows = evaluate_once(
        docs.select(struct("*").alias("row")), spans=find_secret_spans(text, model)
    )

    def build_redacted_text(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(
                F.slice(chars, start.cast("int") + 1, (end - start).cast("int")), ""
            )

        def redact_span(span: Column, i: Column) -> Column:
            gap = slice_text(max_ends[i], span["start"])
            return when(span["start"] >= max_ends[i], concat(gap, lit(placeholder)))

        trailing_text = slice_text(element_at(max_ends, -1), size(chars))
        return concat(array_join(transform("spans", redact_span), ""), trailing_text)

    # Slice a character array: substring scans from the start of the text, while a slice costs only its own length.
    max_ends_expr = _max_preceding_ends(col("spans"))
    redacted = bind(
        split(text, ""),
        lambda chars: bind(
            max_ends_expr, lambda max_ends: build_redacted_text(chars, max_ends)
        ),
    )
    rows = evaluate_once(rows, redacted=when(size("spans") > 0, redacted))
    row = col("row").withField("text", coalesce("redacted", text))
    if length_column in docs.columns:
        length = F.length("redacted").cast(docs.schema[length_column].dataType)
        row = row.withField(length_column, coalesce(length, col("row")[length_column]))
    return rows.select(row.alias("row")).select("row.*")


def _matches(text: Column, pattern: str, predicate: _Predicate) -> Column:
    """Return each match's ``text``, ``accepted`` flag and ``end`` offset, or an empty array if none is accepted.

    Spark does not expose match offsets, so they are computed as the cumulative sum of gap and match lengths.
    """

    def add_offsets(match_texts: Column, accepted: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(match_texts))
        lengths = zip_with(
            gaps,
            match_texts,
            lambda gap, match: (F.length(gap) + F.length(match)).cast("bigint"),
        )
        matches = arrays_zip(
            match_texts,
            accepted,
            _prefix_scan(lengths, lambda left, right: left + right),
        )
        matches = when(array_contains(accepted, True), matches).otherwise(F.array())
        return matches.cast("array<struct<text:string,accepted:boolean,end:bigint>>")

    def evaluate_matches(match_texts: Column) -> Column:
        return bind(
            transform(match_texts, lambda match: predicate(match)),
            lambda accepted: add_offsets(match_texts, accepted),
        )

    return bind(regexp_extract_all(text, lit(pattern), 0), evaluate_matches)


def _max_preceding_ends(spans: Column) -> Column:
    """Return the maximum end offset of the preceding spans, for each span and for the end of the text."""
    return _prefix_scan(concat(F.array(lit(0).cast("bigint")), spans["end"]), greatest)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by stride doubling; appending one element at a time would be quadratic."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc, lambda x, i: coalesce(combine(get(acc, i - stride), x), x)
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array) + 1).cast("int")), array, scan_step
        )

    return bind(values, scan)


def _transition_indices(token: Column) -> Column:
    """Return the transition table index of each character transition in a token."""
    states = transform(split(token, ""), lambda char: instr(lit(_ALPHABET), char))

    def encode_transitions(state_ids: Column) -> Column:
        return transform(
            state_ids,
            lambda state, i: coalesce(get(state_ids, i - 1), lit(0)) * _NUM_STATES
            + state,
        )

    return bind(states, encode_transitions)
