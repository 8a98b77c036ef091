"""Run user-supplied Python callbacks on the executors: per item, per batch or per message.

Callback exceptions are captured in an error column, so one bad input does not fail the job. Spark invokes the
callback again after an executor is lost, so any external side effects must be idempotent.
"""

import time
from collections.abc import Callable, Iterator, Mapping
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_first, col, expr, lit, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from loadwright.errors import CheckFailed, ConfigurationError, describe_error
from loadwright.functions.columns import column
from loadwright.operators.frames import to_struct_type, union_all
from loadwright.operators.ordering import repartition_by_boundaries, with_row_number
from loadwright.operators.quantiles import exact_quantiles
from loadwright.workspace import checkpoint

ItemFunction = Callable[[Any, Mapping[str, Any]], Mapping[str, Any]]
BatchSender = Callable[[int, pa.Table], None]
MessageProcessor = Callable[[Any], Mapping[str, Any]]

_ERROR = StructField("error", StringType())
# Once every core has a task, an extra task is only worthwhile for at least one full Arrow batch of rows.
_MIN_ROWS_PER_TASK = 10_000


class Quantile(NamedTuple):
    """An exact quantile measure on a numeric column. Spark's built-in would buffer all of an item's values."""

    column: str
    fraction: float


# An aggregate expression (Column or SQL string) or a quantile.
Measure = Column | str | Quantile


def for_each_item(
    df: DataFrame,
    item: str,
    measures: Mapping[str, Measure],
    function: ItemFunction,
    result_schema: StructType | str,
    fail_fast: bool = False,
    fail_on_empty: bool = False,
) -> DataFrame:
    """Call ``function(item, measure_values)`` once for each distinct value of the column ``item``.

    The data may be heavily skewed towards one item, so an item's rows are never collected. Spark aggregates them
    into the named ``measures``, which are passed to the function as a mapping.

    Return one row per item, numbered by ``item_index`` in ascending order, with ``status``, the results and
    ``error``. With ``fail_fast`` the first error fails the job; with ``fail_on_empty`` empty input does.
    """
    result_struct = to_struct_type(result_schema)
    measure_names = list(measures)
    arrow_schema = to_arrow_schema(StructType([*result_struct, _ERROR]).toNullable())

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            call_args = zip(
                batch[item].to_pylist(), batch.select(measure_names).to_pylist()
            )
            results = _apply_with_error_capture(
                function, call_args, arrow_schema, fail_fast
            )
            yield results.add_column(0, item, batch[item]).add_column(
                0, "item_index", batch["item_index"]
            )

    indexed_items = with_row_number(
        _aggregate_measures(df, item, measures), [item], "item_index"
    )
    if fail_on_empty and indexed_items.isEmpty():
        raise CheckFailed(f"there is no {item} to work on")
    schema = StructType(
        [indexed_items.schema["item_index"], df.schema[item], *result_struct, _ERROR]
    ).toNullable()
    item_results = checkpoint(indexed_items.mapInArrow(process_partition, schema))
    status = when(col("error").isNull(), "success").otherwise("failed").alias("status")
    return item_results.select(
        "item_index", item, status, *result_struct.names, "error"
    )


def push_batches(
    df: DataFrame,
    key: str,
    batch_size: int,
    sender: BatchSender,
    attempts: int = 1,
    retry_seconds: float = 1.0,
    max_concurrent: int | None = None,
) -> DataFrame:
    """Pass the rows to ``sender(batch_no, rows)`` in consecutive batches ordered by ascending ``key``.

    Rows with the same key stay in one batch. The whole batch fails if the sender raises ``attempts`` times;
    retries use exponential backoff, doubling the delay each time.

    At most ``max_concurrent`` batches are in flight at once. The result has one row per batch. Every evaluation
    sends the batches again, so materialize it before reusing it.
    """
    if batch_size < 1 or attempts < 1:
        raise ConfigurationError("batch_size and attempts must be at least 1")
    key_type = df.schema[key].dataType.simpleString()
    schema = to_struct_type(
        f"batch_no bigint, first_id {key_type}, last_id {key_type}, row_count bigint, error string"
    )
    arrow_schema = to_arrow_schema(schema)

    def send_with_retries(batch_no: int, batch: pa.Table) -> pa.RecordBatch:
        rows = batch.sort_by(key)
        for attempt in range(attempts):
            try:
                sender(batch_no, rows)
                error = None
                break
            except Exception as send_error:
                error = describe_error(send_error)
                if attempt + 1 < attempts:
                    time.sleep(retry_seconds * 2**attempt)
        result_row = [
            batch_no,
            rows[key][0].as_py(),
            rows[key][-1].as_py(),
            rows.num_rows,
            error,
        ]
        return pa.record_batch([[value] for value in result_row], arrow_schema)

    is_success = col("error").isNull()
    return _map_batches(
        df, key, batch_size, send_with_retries, schema, max_concurrent
    ).select(
        *schema.names[:-1],
        is_success.alias("success"),
        when(is_success, 0).otherwise(col("row_count")).alias("rows_failed"),
        "error",
    )


def process_each(
    df: DataFrame,
    value_column: str,
    processor: MessageProcessor,
    result_schema: StructType | str,
) -> DataFrame:
    """Apply ``processor`` to each row's ``value_column`` and append the ``result_schema`` columns and ``error``."""
    added_fields = StructType([*to_struct_type(result_schema), _ERROR]).toNullable()
    arrow_schema = to_arrow_schema(added_fields)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = _apply_with_error_capture(
                processor, zip(batch[value_column].to_pylist()), arrow_schema
            )
            yield pa.RecordBatch.from_arrays(
                batch.columns + results.columns, batch.schema.names + arrow_schema.names
            )

    return df.mapInArrow(
        process_partition, StructType([*df.schema.toNullable(), *added_fields])
    )


def _aggregate_measures(
    df: DataFrame, item: str, measures: Mapping[str, Measure]
) -> DataFrame:
    """Aggregate to one row per item, including the null item, with a column for each measure."""
    quantiles = {
        name: measure
        for name, measure in measures.items()
        if isinstance(measure, Quantile)
    }
    aggregates = [
        (expr(measure) if isinstance(measure, str) else measure).alias(name)
        for name, measure in measures.items()
        if name not in quantiles
    ]
    aggregated = df.groupBy(item).agg(struct(item).alias("_item"), *aggregates)
    for name, quantile in quantiles.items():
        item_quantiles = exact_quantiles(
            df, [item], quantile.column, {name: quantile.fraction}
        )
        aggregated = aggregated.join(
            item_quantiles.select(struct(item).alias("_item"), name), "_item", "left"
        )
    return aggregated.drop("_item")


def _map_batches(
    df: DataFrame,
    key: str,
    batch_size: int,
    function: Callable[[int, pa.Table], pa.RecordBatch],
    schema: StructType,
    max_tasks: int | None,
) -> DataFrame:
    """Apply ``function(batch_no, rows)`` to every batch, shuffling the full rows only once.

    Only the keys are numbered, to find each batch's boundary key. Every partition gets a range of whole batches
    along with their boundary markers, so sorting it places each marker directly after the rows of its batch.
    """
    numbered_keys = with_row_number(
        df.select(column(key).alias("_key")), ["_key"], "place"
    )
    end_keys = numbered_keys.where((col("place") + 1) % batch_size == 0)
    markers = checkpoint(
        end_keys.select(
            col("_key").alias(key), expr(f"place div {batch_size:d}").alias("_end_of")
        )
    )
    num_markers = markers.count()
    spark = df.sparkSession

    target_tasks = max(
        spark.sparkContext.defaultParallelism,
        num_markers * batch_size // _MIN_ROWS_PER_TASK,
    )
    num_tasks = max_tasks or min(
        target_tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    batches_per_task = num_markers // num_tasks + 1
    partition_bounds = markers.where((col("_end_of") + 1) % batches_per_task == 0)
    rows_with_markers = union_all(
        [df.withColumn("_end_of", lit(None).cast("bigint")), markers]
    )
    partitioned = repartition_by_boundaries(
        rows_with_markers, key, partition_bounds, num_markers // batches_per_task + 1
    )

    def process_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_no, rows in _split_at_batch_boundaries(
            record_batches, last_number=num_markers
        ):
            # Duplicate keys spanning several batches all go into the first, which can leave later batches empty.
            if rows.num_rows:
                yield function(batch_no, rows)

    return partitioned.sortWithinPartitions(
        column(key), asc_nulls_first("_end_of")
    ).mapInArrow(process_partition, schema)


def _split_at_batch_boundaries(
    record_batches: Iterator[pa.RecordBatch], last_number: int
) -> Iterator[tuple[int, pa.Table]]:
    """Yield ``(batch_no, rows)`` at each ``_end_of`` marker, then the remaining rows as batch ``last_number``."""
    pending_slices = []
    for record_batch in record_batches:
        rows = pa.table(record_batch.columns, record_batch.schema.names).drop_columns(
            "_end_of"
        )
        batch_numbers, start = record_batch["_end_of"], 0
        for end in pc.indices_nonzero(batch_numbers.is_valid()).to_pylist():
            yield batch_numbers[end].as_py(), pa.concat_tables(
                [*pending_slices, rows[start:end]]
            )
            pending_slices, start = [], end + 1
        pending_slices.append(rows[start:])
    if pending_slices:
        yield last_number, pa.concat_tables(pending_slices)


def _apply_with_error_capture(
    function: Callable[..., Mapping[str, Any]],
    call_args: Iterator[tuple],
    schema: pa.Schema,
    fail_fast: bool = False,
) -> pa.RecordBatch:
    """Return one row per call with the function's result or error. A schema mismatch counts as an error."""

    def try_call(
        callback: Callable[..., Mapping[str, Any]], *args: Any
    ) -> Mapping[str, Any]:
        try:
            return dict(callback(*args))
        except Exception as error:
            if fail_fast:
                raise
            return {"error": describe_error(error)}

    def validate_row(row: Mapping[str, Any]) -> Mapping[str, Any]:
        pa.RecordBatch.from_pylist([row], schema)
        return row

    rows = [try_call(function, *args) for args in call_args]
    try:
        return pa.RecordBatch.from_pylist(rows, schema)
    except (ValueError, TypeError, OverflowError):
        return pa.RecordBatch.from_pylist(
            [try_call(validate_row, row) for row in rows], schema
        )
