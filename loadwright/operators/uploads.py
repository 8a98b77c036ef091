"""Parse uploaded CSV and JSON files from the file bodies in an object listing.

Headers are resolved per file and every record keeps its position, so an invalid record can be traced to its source
and an invalid file can be rejected as a whole.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_size,
    bool_or,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    posexplode,
    posexplode_outer,
    size,
    when,
    zip_with,
)
from pyspark.sql.types import FractionalType, IntegralType, StructField, StructType

from loadwright.errors import ConfigurationError
from loadwright.functions import csv_text
from loadwright.functions.columns import all_of, is_true, matching_condition_names
from loadwright.functions.json_values import (
    is_json_object,
    json_elements,
    json_value,
    parse_json,
)
from loadwright.functions.paths import has_suffix
from loadwright.functions.text import is_full_match, null_if_empty, utf8_text
from loadwright.operators.frames import (
    to_struct_type,
    evaluate_once,
    explode_with_position,
    union_all,
)

_INTEGER_PATTERN = r"-?[0-9]{1,18}"
_DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
_NEGATIVE_DECIMAL_PATTERN = r"-(?=.*[1-9])[0-9]+(?:\.[0-9]+)?"


def filter_by_suffix(files: DataFrame, suffix: str) -> DataFrame:
    """Return the files whose object key ends with ``suffix``, ignoring case."""
    return files.where(has_suffix(col("object_key"), [suffix], ignore_case=True))


def parse_csv_records(files: DataFrame, keep_empty_files: bool = False) -> DataFrame:
    """Parse CSV files into one row per record, with the file's ``header``, a 1-based ``record_no`` and ``fields``.

    With ``keep_empty_files``, a file with no records produces one row with null ``record_no`` and ``fields``.
    """
    explode = posexplode_outer if keep_empty_files else posexplode
    split_df = evaluate_once(
        files, _records=csv_text.split_records(utf8_text(col("body")))
    ).drop("body")
    with_header_df = evaluate_once(
        split_df, header=csv_text.split_fields(get("_records", 0))
    )
    rows = with_header_df.select(
        "*",
        explode(F.slice("_records", 2, size("_records"))).alias("_position", "_record"),
    )
    rows = rows.withColumn("record_no", col("_position").cast("bigint") + 1).drop(
        "_records", "_position"
    )
    return evaluate_once(
        _rebalance_records(rows), fields=csv_text.split_fields(col("_record"))
    ).drop("_record")


def get_csv_field(name: str) -> Column:
    """Return the field with header ``name`` from a ``parse_csv_records`` row, or null if it is empty or missing."""
    return csv_text.get_field_by_name(col("header"), col("fields"), name)


def field_count_matches_header() -> Column:
    """Check whether a ``parse_csv_records`` row has the same number of fields as its header."""
    return array_size("fields") == array_size("header")


def typed_csv_records(files: DataFrame, schema: StructType | str) -> DataFrame:
    """Parse CSV records into the columns of ``schema``, matched by header name, and add a ``status``.

    A record is ``rejected``, with all values set to null, if its field count differs from the header's or a value
    cannot be parsed as its column's type.
    """
    fields = to_struct_type(schema).fields
    raw_df = evaluate_once(
        parse_csv_records(files),
        **{f"_text_{field.name}": get_csv_field(field.name) for field in fields},
    )
    parsed_values = {
        field.name: _parse_strict(col(f"_text_{field.name}"), field) for field in fields
    }
    has_valid_types = all_of(
        col(f"_text_{name}").isNull() | value.isNotNull()
        for name, value in parsed_values.items()
    )
    return evaluate_once(
        raw_df, _loaded=field_count_matches_header() & has_valid_types
    ).select(
        "object_key",
        "record_no",
        when(col("_loaded"), "loaded").otherwise("rejected").alias("status"),
        *(
            when(col("_loaded"), col(f"_text_{f.name}").cast(f.dataType)).alias(f.name)
            for f in fields
        ),
    )


def typed_json_records(files: DataFrame, schema: StructType | str) -> DataFrame:
    """Parse files containing a JSON array or a single object into the columns of ``schema`` and add a ``status``.

    Any other file produces one ``rejected`` row with ``record_no`` 0. Fields with a mismatched JSON type are null.
    """
    document = col("_document")
    records = when(is_json_object(document), array(document)).otherwise(
        json_elements(document)
    )
    parsed_df = evaluate_once(files, _document=parse_json(utf8_text(col("body"))))
    rows = _rebalance_records(
        explode_with_position(parsed_df, records, "record_no").select(
            "object_key", "record_no", "element"
        )
    )
    return rows.select(
        "object_key",
        col("record_no").cast("bigint"),
        when(col("record_no") > 0, "loaded").otherwise("rejected").alias("status"),
        *(
            json_value(col("element"), field.name, field.dataType).alias(field.name)
            for field in to_struct_type(schema)
        ),
    )


READERS: Mapping[str, Callable[[DataFrame, StructType | str], DataFrame]] = {
    ".csv": typed_csv_records,
    ".json": typed_json_records,
}


def read_uploads(
    files: DataFrame, schema: StructType | str, suffixes: Sequence[str] = tuple(READERS)
) -> DataFrame:
    """Read typed records from the files matching ``suffixes``, using the reader registered for each suffix."""
    if unsupported_suffixes := [suffix for suffix in suffixes if suffix not in READERS]:
        raise ConfigurationError(
            f"no reader for {unsupported_suffixes}; known are {list(READERS)}"
        )
    return union_all(
        READERS[suffix](filter_by_suffix(files, suffix), schema) for suffix in suffixes
    )


def validate_csv_files(
    files: DataFrame, required_columns: Sequence[str], non_negative_column: str
) -> DataFrame:
    """Count each file's ``records``, its ``malformed`` records and the violations in its well-formed records.

    ``null_violations`` counts empty fields in the ``required_columns`` present in the file. ``range_violations``
    counts negative numbers in ``non_negative_column``. ``passed`` is true if the file has that column, at least one
    record, and no malformed records or violations.
    """
    header = col("header")
    null_conditions = [
        array_contains(header, name) & get_csv_field(name).isNull()
        for name in required_columns
    ]
    null_count = sum(
        count_if(field_count_matches_header() & is_null) for is_null in null_conditions
    )
    negative_count = count_if(
        field_count_matches_header()
        & is_full_match(get_csv_field(non_negative_column), _NEGATIVE_DECIMAL_PATTERN)
    )
    counts = (
        parse_csv_records(files, keep_empty_files=True)
        .groupBy("object_key")
        .agg(
            count("record_no").alias("records"),
            count_if(~field_count_matches_header()).alias("malformed"),
            lit(null_count).cast("bigint").alias("null_violations"),
            when(
                bool_or(array_contains(header, non_negative_column)), negative_count
            ).alias("range_violations"),
        )
    )
    violation_count = (
        col("malformed") + col("null_violations") + col("range_violations")
    )
    return counts.withColumn(
        "passed", is_true((col("records") > 0) & (violation_count == 0))
    )


def check_csv_field_patterns(
    files: DataFrame, patterns: Mapping[str, str]
) -> DataFrame:
    """Return each file with its ``records`` count and a rejection ``reason``, which is null for valid files.

    A file must contain every column in ``patterns``, and every record must have a matching value in each of them.
    """
    failure_conditions = {
        f"no {name} column": ~is_true(array_contains("header", name))
        for name in patterns
    }
    failure_conditions["ragged record"] = ~field_count_matches_header()
    for name, pattern in patterns.items():
        can_validate = field_count_matches_header() & array_contains("header", name)
        failure_conditions[f"bad {name}"] = can_validate & ~is_true(
            is_full_match(get_csv_field(name), pattern)
        )
    reasons = matching_condition_names(
        {reason: bool_or(condition) for reason, condition in failure_conditions.items()}
    )
    metadata_columns = [name for name in files.columns if name != "body"]
    return (
        parse_csv_records(files, keep_empty_files=True)
        .groupBy(*metadata_columns)
        .agg(
            count("record_no").alias("records"),
            null_if_empty(array_join(reasons, ", ")).alias("reason"),
        )
    )


def csv_to_documents(files: DataFrame, key_column: str) -> DataFrame:
    """Convert each well-formed CSV record into a document with a ``doc_key`` and ``text`` of ``header: field`` lines."""
    lines = zip_with(
        "header",
        "fields",
        lambda name, field: concat(name, lit(": "), null_if_empty(field)),
    )
    return (
        parse_csv_records(files)
        .where(field_count_matches_header())
        .select(
            "object_key",
            "record_no",
            get_csv_field(key_column).alias("doc_key"),
            concat_ws("\n", lines).alias("text"),
        )
    )


def _rebalance_records(records: DataFrame) -> DataFrame:
    """Rebalance records to parallelize downstream work on large files, since each file is split by a single task."""
    return records.hint("rebalance", col("object_key"), col("record_no"))


def _parse_strict(text: Column, field: StructField) -> Column:
    """Cast ``text`` to the field's type. Unlike a plain cast, reject padded numbers, exponents and literals like NaN."""
    value = text.try_cast(field.dataType)
    if isinstance(field.dataType, IntegralType):
        return when(is_full_match(text, _INTEGER_PATTERN), value)
    return (
        when(is_full_match(text, _DECIMAL_PATTERN), value)
        if isinstance(field.dataType, FractionalType)
        else value
    )
