"""Helpers for building input tables and comparing results."""

import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from loadwright.operators.frames import create_local_df

NOON = datetime(2024, 6, 30, 12)

# Synthetic values that are often lost or corrupted in a file write/read round trip.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  padded\t",
    '"',
    '""',
    'say "hi", ok',
    "back\\slash\\",
    "\\n",
    "\\N",
    "a|b\x01c",
    "line\nbreak",
    "cr\ronly",
    "crlf\r\nend\r\n",
    "\r",
    "\n",
    "#comment",
    "null",
    "NaN",
    "Zoë 🚚 漢字\u00a0\u2028",
    "x" * 50_000,
]


class Tables:
    """A folder of Parquet input tables, read and written without Spark."""

    def __init__(self, folder: Path, schemas_from: "Tables | None" = None):
        self.folder = folder
        self.path = str(folder)
        self.schemas_from = schemas_from or self

    def names(self) -> list[str]:
        return sorted(file.stem for file in self.folder.glob("*.parquet"))

    def rows(self, table_name: str) -> list[dict[str, Any]]:
        return pq.read_table(self.folder / f"{table_name}.parquet").to_pylist()

    def objects(self, bucket: str) -> list[dict[str, Any]]:
        return [
            row for row in self.rows("stored_objects") if row["bucket_name"] == bucket
        ]

    def add(self, table_name: str, rows: Iterable[dict[str, Any]]) -> None:
        """Append rows to a table as one Parquet file. Missing columns default to null."""
        schema = pq.read_schema(self.schemas_from.folder / f"{table_name}.parquet")
        path = self.folder / f"{table_name}.parquet"
        path.mkdir(exist_ok=True)
        nullable_schema = pa.schema([field.with_nullable(True) for field in schema])
        pq.write_table(
            pa.Table.from_pylist(list(rows), nullable_schema),
            path / f"{len(list(path.iterdir()))}.parquet",
        )

    def copy(self, *table_names: str) -> None:
        for table_name in table_names:
            self.add(table_name, self.schemas_from.rows(table_name))

    def query(self, sql: str) -> tuple[list[str], list[tuple]]:
        """Run a DuckDB query against these tables and return its column names and rows."""
        with duckdb.connect() as connection:
            for path in self.folder.glob("*.parquet"):
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_pattern)).create_view(path.stem)
            result = connection.sql(sql)
            return result.columns, result.fetchall()


def make_object_row(
    bucket: str, key: str, body: bytes | str | None = b"", **columns: Any
) -> dict[str, Any]:
    """Build a row for the ``stored_objects`` table."""
    body = body.encode() if isinstance(body, str) else body
    metadata = {
        "bucket_name": bucket,
        "object_key": key,
        "size_bytes": len(body or b""),
        "modified_at": NOON,
    }
    return {**metadata, "body": body, **columns}


def frame(spark: SparkSession, schema: str, *rows: Sequence) -> DataFrame:
    return create_local_df(spark, rows, schema)


def evaluate(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Sequence,
    dtype: str = "string",
) -> list:
    """Apply ``function`` to each value in Spark tasks, as for a real table, and return results in input order."""
    input_df = create_local_df(
        spark, enumerate(values), f"position int, value {dtype}"
    ).repartition(2)
    return [
        result
        for _, result in sorted(
            input_df.select("position", function(col("value"))).collect()
        )
    ]


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and floating-point rounding."""
    left, right = (
        sorted(map(tuple, _collect_rows(rows)), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(left, right):
        assert _values_equal(
            actual_row, expected_row
        ), f"first difference:\n{actual_row}\n{expected_row}"
    assert len(left) == len(
        right
    ), f"first surplus row: {max(left, right, key=len)[min(len(left), len(right))]}"


def assert_equals_sql(actual_df: DataFrame, tables: Tables, sql: str) -> None:
    expected_columns, expected_rows = tables.query(sql)
    assert actual_df.columns == expected_columns
    assert_rows(actual_df, expected_rows)


def read_json(path: Path) -> Any:
    return json.loads(path.read_text(encoding="utf-8"))


def parse_strict_json(text: str | bytes | None) -> Any:
    """Parse JSON, rejecting NaN and Infinity. On invalid input, return the ``ValueError`` class instead of raising."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(
            as_text(text) if isinstance(text, bytes) else text or "",
            parse_constant=reject_constant,
        )
    except ValueError:
        return ValueError


def as_text(body: bytes | None) -> str:
    return (body or b"").decode(errors="replace")


def data_files(folder: Path) -> list[Path]:
    """List the files Spark reads under a folder, skipping files and subfolders that start with ``.`` or ``_``."""
    files = [path for path in folder.rglob("*") if path.is_file()]
    return sorted(
        path
        for path in files
        if all(part[0] not in "._" for part in path.relative_to(folder).parts)
    )


def write_files(folder: Path, files: Mapping[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def read_files(folder: Path) -> dict[str, bytes]:
    """Return the contents of all files under a folder, including hidden files, keyed by relative path."""
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _collect_rows(rows: DataFrame | Iterable[Sequence]) -> Iterable[Sequence]:
    return rows.collect() if isinstance(rows, DataFrame) else rows


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(ours: Any, theirs: Any) -> bool:
    if isinstance(ours, (list, tuple)) and isinstance(theirs, (list, tuple)):
        return len(ours) == len(theirs) and all(map(_values_equal, ours, theirs))
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return type(ours) is type(theirs) and ours == theirs
