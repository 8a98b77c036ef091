"""Parse and validate text extracts whose records are ``Label: value`` lines delimited by separator lines."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract,
    size,
    split,
    struct,
    translate,
    trim,
    when,
)

from loadwright.functions.binary import gunzip
from loadwright.functions.columns import (
    all_of,
    bind,
    is_true,
    matching_condition_names,
    sum_or_zero,
)
from loadwright.functions.paths import has_suffix
from loadwright.functions.text import (
    is_full_match,
    null_if_empty,
    escape_regex,
    unescape_line_breaks,
    utf8_text,
)
from loadwright.functions.times import parse_iso_date
from loadwright.operators.frames import evaluate_once

TEXT_SUFFIXES = (".txt", ".txt.gz")
AMOUNT_FINDINGS = ("missing", "malformed", "too_low", "too_high")

_AMOUNT_PATTERN = r"\$-?(?:[0-9]{1,3}(?:,[0-9]{3})++|[0-9]++)\.[0-9]{2}"


@dataclass(frozen=True)
class RecordLayout:
    """The record format of a text extract and the field labels used for validation.

    With ``escaped_values``, values were encoded by ``escape_line_breaks`` and are decoded losslessly. Otherwise
    leading and trailing spaces are trimmed.
    """

    separator: str
    banner: str
    key_label: str
    required_labels: Sequence[str]
    start_label: str
    end_label: str
    escaped_values: bool = False

    def records(self, text: Column) -> Column:
        """Split ``text`` into records on separator lines, dropping blank and banner-only chunks.

        Every line of a record, including the first, is preceded by a newline. Patterns can therefore start with a
        literal, which is much faster to search for than a start-of-line anchor.
        """
        chunks = split(
            concat(lit("\n"), text), rf"\n{escape_regex(self.separator)}(?![^\n])"
        )
        blank_or_banner_pattern = rf"[ \n]*+(?:{escape_regex(self.banner)}[ \n]*+)?"
        return F.filter(
            chunks, lambda chunk: ~is_full_match(chunk, blank_or_banner_pattern)
        )

    def field(self, record: Column, label: str) -> Column:
        """Extract the first value for ``label`` from an element of ``records``, or null if it is missing or empty."""
        raw_value = regexp_extract(record, rf"\n{escape_regex(label)}: ?([^\n]*)", 1)
        return null_if_empty(
            unescape_line_breaks(raw_value) if self.escaped_values else trim(raw_value)
        )

    def lacks(self, record: Column, label: str) -> Column:
        """Check whether the value for ``label`` is missing or contains only spaces and escaped line breaks."""
        blank_pattern = r"(?: |\\[nr])*+" if self.escaped_values else " *+"
        return (
            regexp_extract(
                record, rf"\n{escape_regex(label)}:{blank_pattern}([^\n]?)", 1
            )
            == ""
        )


@dataclass(frozen=True)
class AmountRange:
    """Inclusive ``low`` and ``high`` bounds for the field ``label``, an amount such as ``$-1,234.50``."""

    label: str
    low: Decimal | int
    high: Decimal | int

    def finding(self, record: Column, layout: RecordLayout) -> Column:
        """Validate a record's amount and return one of ``AMOUNT_FINDINGS``, or null if it is valid."""

        def classify_amount(text: Column) -> Column:
            numeric_text = translate(text, "$,", "")
            # An amount that overflows a decimal is far outside any range, so falling back to a double is safe.
            decimal_value = numeric_text.try_cast("decimal(38,2)")
            double_value = numeric_text.try_cast("double")
            return (
                when(text.isNull(), "missing")
                .when(~is_full_match(text, _AMOUNT_PATTERN), "malformed")
                .when(
                    coalesce(decimal_value < self.low, double_value < self.low),
                    "too_low",
                )
                .when(
                    coalesce(decimal_value > self.high, double_value > self.high),
                    "too_high",
                )
            )

        return when(
            record.isNotNull(), bind(layout.field(record, self.label), classify_amount)
        )


@dataclass(frozen=True)
class TextQualityLimits:
    """Data quality thresholds for a set of extracts. ``amounts`` adds a check for malformed or out-of-range amounts."""

    min_files: int = 1
    min_bytes: int = 104_858
    min_records: int = 100
    max_incomplete_percent: float = 10
    amounts: AmountRange | None = None


def decode_text_files(listing: DataFrame) -> DataFrame:
    """Decode a listing's plain and gzip text files into ``text``, which is empty if the body is missing or corrupt."""
    key, body = col("object_key"), col("body")
    is_gzip = key.endswith(".gz")
    content = when(is_gzip, gunzip(when(is_gzip, body))).otherwise(body)
    files = listing.where(has_suffix(key, TEXT_SUFFIXES))
    decoded_df = evaluate_once(files, text=coalesce(utf8_text(content), lit("")))
    return decoded_df.select(key, "size_bytes", "text", lit(True).alias("opens_file"))


def read_delimited_text_files(
    spark: SparkSession, folder: str, layout: RecordLayout
) -> DataFrame:
    """Read a folder of gzip text files into the same schema as ``decode_text_files``.

    Every record must begin and end with a separator line. Spark streams each file one record at a time, so files
    can be of any size. ``opens_file`` is true only for the first row of each file.
    """
    options = {
        "lineSep": f"{layout.separator}\n" * 2,
        "recursiveFileLookup": True,
        "pathGlobFilter": "*.txt.gz",
    }
    return spark.read.text(folder, **options).select(
        col("_metadata.file_path").alias("object_key"),
        col("_metadata.file_size").alias("size_bytes"),
        col("value").alias("text"),
        col("value").startswith(layout.separator).alias("opens_file"),
    )


def split_records(
    files: DataFrame, layout: RecordLayout, keep_empty_files: bool = False
) -> DataFrame:
    """Explode the output of ``decode_text_files`` into one row per ``record``, with a 1-based ``record_no``.

    With ``keep_empty_files``, a file with no records produces one row with both columns null.
    """
    explode = posexplode_outer if keep_empty_files else posexplode
    records = files.select(
        "*", explode(layout.records(col("text"))).alias("record_no", "record")
    ).drop("text")
    return records.withColumn("record_no", col("record_no").cast("bigint") + 1)


def check_records(records: DataFrame, layout: RecordLayout) -> DataFrame:
    """Add ``record_key``, ``missing_fields``, ``start_date``, ``end_date``, ``format_ok`` and ``order_ok``.

    A missing date passes both date checks.
    """
    record = col("record")
    missing_fields = matching_condition_names(
        {label: layout.lacks(record, label) for label in layout.required_labels}
    )
    fields_df = evaluate_once(
        records,
        record_key=layout.field(record, layout.key_label),
        missing_fields=missing_fields,
        _start=layout.field(record, layout.start_label),
        _end=layout.field(record, layout.end_label),
    )
    start = col("start_date")
    end = col("end_date")
    parsed_df = fields_df.withColumns(
        {
            f"{bound}_date": parse_iso_date(col(f"_{bound}"))
            for bound in ("start", "end")
        }
    )
    format_ok = (col("_start").isNull() | start.isNotNull()) & (
        col("_end").isNull() | end.isNotNull()
    )
    return parsed_df.withColumns(
        {"format_ok": format_ok, "order_ok": ~is_true(end <= start)}
    ).drop("_start", "_end")


def find_duplicate_keys(records: DataFrame, layout: RecordLayout) -> DataFrame:
    """Return each duplicate record key with its ``records`` and ``files`` counts and its ``first_file``."""
    keyed_df = evaluate_once(
        records, record_key=layout.field(col("record"), layout.key_label)
    )
    counts = (
        keyed_df.where(col("record_key").isNotNull())
        .groupBy("record_key")
        .agg(
            count("*").alias("records"),
            count_distinct("object_key").alias("files"),
            F.min("object_key").alias("first_file"),
        )
    )
    return counts.where(col("records") > 1)


def validate_amounts_by_file(
    files: DataFrame, layout: RecordLayout, amount_range: AmountRange
) -> DataFrame:
    """Count ``records`` and each amount finding per file. ``passed`` is true if every amount is valid or missing."""
    records = split_records(files, layout, keep_empty_files=True)
    findings_df = evaluate_once(
        records, finding=amount_range.finding(col("record"), layout)
    )
    return findings_df.groupBy("object_key").agg(
        count("record_no").alias("records"),
        *(
            count_if(col("finding") == finding).alias(finding)
            for finding in AMOUNT_FINDINGS
        ),
        (count_if(col("finding") != "missing") == 0).alias("passed"),
    )


def quality_report(
    files: DataFrame, layout: RecordLayout, limits: TextQualityLimits
) -> DataFrame:
    """Run eight data quality checks (nine with amounts) on the output of ``decode_text_files``.

    Returns one row per check, each with the overall ``score``, the percentage of checks that passed.

    The files are scanned once. File-level metrics are counted only on each file's first row. All metrics are
    aggregated by record key and then globally, so duplicate keys are counted in the same pass.
    """
    patterns = [layout.banner, *(f"{label}:" for label in layout.required_labels)]
    flagged_df = evaluate_once(
        files,
        has_patterns=all_of(col("text").contains(pattern) for pattern in patterns),
    )
    checked_df = check_records(
        split_records(flagged_df, layout, keep_empty_files=True), layout
    )
    is_record = col("record_no").isNotNull()
    is_first_row = col("opens_file") & (coalesce("record_no", lit(1)) == 1)
    metrics = {
        "files": count_if(is_first_row),
        "bytes": F.sum(when(is_first_row, col("size_bytes"))),
        "records": count_if(is_record),
        "patterns": count_if(is_first_row & ~col("has_patterns")),
        "completeness": count_if(is_record & (size("missing_fields") > 0)),
        "duplicates": greatest(count("record_key") - 1, lit(0)),
        "date_format": count_if(~col("format_ok")),
        "date_order": count_if(~col("order_ok")),
    }
    if limits.amounts:
        metrics["amounts"] = count_if(
            limits.amounts.finding(col("record"), layout) != "missing"
        )
    per_key_df = checked_df.groupBy("record_key").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    totals = per_key_df.agg(*(sum_or_zero(name).alias(name) for name in metrics))

    pass_conditions = {name: col(name) == 0 for name in metrics} | {
        "files": col("files") >= limits.min_files,
        "bytes": col("bytes") >= limits.min_bytes,
        "records": col("records") >= limits.min_records,
        "completeness": col("completeness") * 100
        <= col("records") * limits.max_incomplete_percent,
    }
    checks = [
        struct(
            lit(name).alias("check_name"),
            col(name).alias("observed"),
            condition.alias("passed"),
        )
        for name, condition in pass_conditions.items()
    ]
    score = (
        sum(condition.cast("int") for condition in pass_conditions.values())
        * 100
        / len(pass_conditions)
    )
    return totals.select(inline(array(*checks)), score.alias("score"))
