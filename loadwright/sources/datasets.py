"""Read and write CSV, JSON Lines, Parquet and plain text datasets, with options for lossless round trips."""

import re
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, concat_ws, count, lit
from pyspark.sql.types import StructType

from loadwright.errors import ConfigurationError, require_choice
from loadwright.functions.columns import column, quote_name
from loadwright.functions.text import escape_line_breaks
from loadwright.sources import filesystem

# Either a path whose extension determines the format, or keyword arguments for ``read_source``.
Source = str | Mapping[str, Any]

WRITE_MODES = ("create", "append", "replace")

_MICROSECOND_TIMESTAMP_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# By default, Spark trims CSV values, escapes quotes with a backslash, and truncates timestamps to milliseconds.
_WRITE_OPTIONS = {
    "csv": {
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        **_MICROSECOND_TIMESTAMP_FORMATS,
    },
    "json": {"ignoreNullFields": "false", **_MICROSECOND_TIMESTAMP_FORMATS},
    "parquet": {},
    "text": {},
}

# RFC 4180 quoting. Unless charToEscapeQuoteEscaping is set to the quote, Spark uses NUL and drops it from the data.
_CSV_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"', "multiLine": True}

# By default, Spark's JSON reader rejects strings longer than 20 million characters.
_JSON_LIMITS = {"maxStringLen": 2**31 - 1}
_FORMAT_ALIASES = {"txt": "text", "jsonl": "json"}
_SUFFIX = re.compile(r"\.(\w+?)(?:\.(?:gz|bz2))?/?$")


def write_dataset(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    *,
    mode: str = "create",
    compression: str | None = None,
    partition_by: Sequence[str] = (),
    few_folders: bool = False,
    header: bool = True,
    separator: str = ",",
) -> int:
    """Write ``df`` and return the row count, computed in the same pass.

    If ``path`` exists, mode ``create`` fails, ``append`` adds to it and ``replace`` first moves it to a backup
    folder. With ``partition_by``, rows are rebalanced so that small partitions produce one file and large ones
    are split across tasks. ``few_folders`` skips that shuffle, so every task may write to every partition.

    The ``text`` format writes one line per row. A single column is written as is; multiple columns are joined
    with ``separator`` and their line breaks are escaped.
    """
    file_format = _resolve_format(file_format)
    require_choice("mode", mode, WRITE_MODES)
    if file_format == "text":
        df = _to_text_lines(df, partition_by, separator)
    if partition_by and not few_folders:
        df = df.hint("rebalance", *map(column, partition_by))
    observation = Observation()
    writer = df.observe(observation, count("*").alias("rows")).write.format(file_format)
    options = {"compression": compression, **_WRITE_OPTIONS[file_format]}
    if file_format == "csv":
        options.update(header=header, sep=separator)
    save_options = {name: value for name, value in options.items() if value is not None}
    if mode == "replace":
        filesystem.set_aside(df.sparkSession, path)
    writer.mode("append" if mode == "append" else "errorifexists").partitionBy(
        list(partition_by)
    ).save(path, **save_options)
    return observation.get["rows"]


def read_dataset(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str,
    *,
    header: bool = True,
    separator: str = ",",
) -> DataFrame:
    """Read a dataset written by ``write_dataset``.

    Nulls remain distinct from empty strings, and CR, LF and CRLF are preserved. The ``text`` format ignores
    ``schema`` and returns one row per line in the ``value`` column.
    """
    file_format = _resolve_format(file_format)
    if file_format == "text":
        return spark.read.text(path, lineSep="\n")
    reader = spark.read.format(file_format).schema(schema)
    if file_format == "csv":
        # Use a null marker absent from the data, so only unquoted empty fields are null and "" stays an empty string.
        null_marker = f"null-{uuid.uuid4().hex}"
        reader = reader.options(
            header=header,
            sep=separator,
            lineSep="\n",
            nullValue=null_marker,
            **_CSV_QUOTING,
        )
    elif file_format == "json":
        reader = reader.options(**_JSON_LIMITS)
    return reader.option("mode", "FAILFAST").load(path)


def store(
    df: DataFrame, path: str, split_by: str | list[str] | None = None
) -> DataFrame:
    """Write ``df`` as Parquet, replacing any previous output, and read it back.

    ``split_by`` partitions the output without a shuffle, so valid and rejected rows can be written in one pass.
    Use a low-cardinality column, such as a status, or columns that ``df`` is already partitioned by.
    """
    filesystem.set_aside(df.sparkSession, path)
    df.write.parquet(path, partitionBy=split_by)
    return _read_back(df, path)


def materialize_partitioned(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Write and read back ``df`` like ``store``, rebalancing first to support any number of partitions."""
    write_dataset(df, path, mode="replace", partition_by=partition_by)
    return _read_back(df, path)


def external_read_options(file_format: str) -> dict[str, Any]:
    """Return reader options for files from external systems. CSV files are assumed to have a header."""
    return {"csv": {"header": True, **_CSV_QUOTING}, "json": _JSON_LIMITS}.get(
        file_format, {}
    )


def read_path(
    spark: SparkSession,
    path: str,
    file_format: str = "csv",
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read files from an external system. If ``schema`` is omitted, inferring it takes an extra pass."""
    file_format = _resolve_format(file_format)
    return spark.read.load(
        path,
        file_format,
        schema,
        inferSchema=schema is None,
        **external_read_options(file_format),
    )


def read_by_suffix(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a file, inferring its format from the extension.

    A ``.json`` file holds a single record or an array of records; ``.jsonl`` holds one record per line.
    """
    suffix_match = _SUFFIX.search(path.lower())
    if suffix_match is None:
        raise ConfigurationError(f"cannot tell the format of {path!r} from its suffix")
    if suffix_match[1] == "json":
        return spark.read.load(path, "json", schema, multiLine=True, **_JSON_LIMITS)
    return read_path(spark, path, suffix_match[1], schema)


def read_source(
    spark: SparkSession,
    source_type: str,
    location: str | None = None,
    *,
    sql_query: str | None = None,
    schema: StructType | str | None = None,
    connection: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a configured source. ``location`` is a query, table name or path; ``sql_query`` takes precedence.

    ``source_type`` is ``sql`` or ``table`` for the Spark catalog, ``jdbc`` for a database configured by the JDBC
    options in ``connection``, a file format name, or ``file`` to infer the format from the extension.
    """
    if not (sql_query or location):
        raise ConfigurationError("a source needs a location or a query")
    if source_type == "jdbc":
        query_options = {"query": sql_query} if sql_query else {"dbtable": location}
        return spark.read.load(
            format="jdbc",
            **{"preferTimestampNTZ": "true", **(connection or {}), **query_options},
        )
    if sql_query or source_type == "sql":
        return spark.sql(sql_query or location)
    if source_type == "table":
        return spark.table(location)
    if source_type == "file":
        return read_by_suffix(spark, location, schema)
    return read_path(spark, location, source_type, schema)


def read_configured_source(spark: SparkSession, source: Source) -> DataFrame:
    """Read a source from a config entry: either a path or a mapping of ``read_source`` arguments."""
    return (
        read_by_suffix(spark, source)
        if isinstance(source, str)
        else read_source(spark, **source)
    )


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(quote_name, df.columns))
    )


def _resolve_format(file_format: str) -> str:
    format_name = _FORMAT_ALIASES.get(file_format.lower(), file_format.lower())
    if format_name not in _WRITE_OPTIONS:
        raise ConfigurationError(
            f"unknown format {file_format!r}; known are {sorted(_WRITE_OPTIONS)}"
        )
    return format_name


def _to_text_lines(
    df: DataFrame, partition_by: Sequence[str], separator: str
) -> DataFrame:
    fields = [
        coalesce(column(name).cast("string"), lit(""))
        for name in df.columns
        if name not in partition_by
    ]
    line = (
        fields[0]
        if len(fields) == 1
        else escape_line_breaks(concat_ws(separator, *fields))
    )
    return df.select(line.alias("value"), *map(column, partition_by))
