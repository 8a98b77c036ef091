"""Identify the schemas used by a topic's messages and decode the messages with them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    expr,
    from_json,
    get,
    greatest,
    lag,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    sort_array,
    translate,
    unhex,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StructField, StructType

from loadwright.functions import avro
from loadwright.functions import messages as wire
from loadwright.functions.times import epoch_millis
from loadwright.operators.frames import to_struct_type, evaluate_once
from loadwright.operators.joins import broadcast_if_small, join_lookups, lookup_side
from loadwright.operators.offsets import (
    MESSAGE_ID_COLUMNS,
    PARTITION,
    count_distinct_messages,
    build_offset_bitmaps,
    get_partition_watermarks,
)


def identify_schemas(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each distinct message's ``schema_id``, ``id_source`` (frame or header) and schema registry entry."""
    value = col("msg_value")
    ids_df = messages.select(
        *MESSAGE_ID_COLUMNS,
        _schema_id().alias("schema_id"),
        wire.is_framed(value).alias("framed"),
    ).distinct()
    id_source = when(col("framed"), "frame").when(
        col("schema_id").isNotNull(), "header"
    )
    identified_df = ids_df.select(
        *MESSAGE_ID_COLUMNS, "schema_id", id_source.alias("id_source")
    )
    registry_columns = [name for name in registry.columns if name != "schema_id"]
    return identified_df.join(broadcast_if_small(registry), "schema_id", "left").select(
        *identified_df.columns, *registry_columns
    )


def compute_schema_distribution(
    messages: DataFrame, per_partition: bool = False
) -> DataFrame:
    """Compute each schema ID's message count, partitions, offset range and percentage per topic or partition.

    The most frequent schema in each group is flagged as ``dominant``.
    """
    group_keys = PARTITION if per_partition else ["topic"]
    identified_df = evaluate_once(messages, schema_id=_schema_id()).where(
        col("schema_id").isNotNull()
    )
    distribution_df = (
        build_offset_bitmaps(identified_df, "schema_id")
        .groupBy(*group_keys, "schema_id")
        .agg(
            count_distinct_messages().alias("messages"),
            sort_array(collect_set("partition_id")).alias("partitions"),
            F.min("low").alias("first_offset"),
            F.max("last").alias("last_offset"),
        )
    )
    window = Window.partitionBy(*group_keys)
    return distribution_df.withColumns(
        {
            "percentage": col("messages") * 100 / F.sum("messages").over(window),
            "dominant": row_number().over(window.orderBy(desc("messages"), "schema_id"))
            == 1,
            "multiple_schemas": count("*").over(window) > 1,
        }
    )


def with_schema_status(distribution_df: DataFrame, registry: DataFrame) -> DataFrame:
    """Compare each schema from ``compute_schema_distribution`` with the latest version of its topic's value subject.

    ``standing`` is ``current``, ``outdated``, ``foreign`` (registered under another subject) or ``unregistered``.
    """
    registry = broadcast_if_small(
        registry.select("schema_id", "subject", "schema_version")
    )
    latest_versions = registry.groupBy(col("subject").alias("_own")).agg(
        F.max("schema_version").alias("latest_version")
    )
    status = (
        when(col("subject").isNull(), "unregistered")
        .when(col("subject") != col("_own"), "foreign")
        .when(col("schema_version") < col("latest_version"), "outdated")
        .otherwise("current")
    )
    with_subject_df = distribution_df.withColumn("_own", concat("topic", lit("-value")))
    joined_df = join_lookups(
        with_subject_df, {"schema_id": registry, "_own": latest_versions}
    )
    return joined_df.select(
        *distribution_df.columns,
        "schema_version",
        "latest_version",
        status.alias("standing"),
    )


def probe_schemas(messages: DataFrame, probes: int = 50) -> DataFrame:
    """Sample the schema ID of the first message at or after each of ``probes`` evenly spaced offsets per partition.

    Messages are bucketed by the nearest probe offset at or before them, and only the first in each bucket is kept.
    That message also backfills the empty buckets directly before it, which avoids a range join.
    """
    step = greatest(expr(f"(last + 1 - low) div {probes:d}"), lit(1))
    steps_df = lookup_side(
        get_partition_watermarks(messages).select(*PARTITION, "low", step.alias("step"))
    )
    bucket = least(expr("(msg_offset - low) div step"), lit(probes - 1))
    first_messages = (
        messages.join(steps_df, PARTITION)
        .groupBy(*PARTITION, "low", "step", bucket.alias("slot"))
        .agg(
            F.min("msg_offset").alias("hit"),
            min_by(_schema_id(), "msg_offset").alias("schema_id"),
        )
    )
    window = Window.partitionBy(*PARTITION)
    probes_df = first_messages.withColumns(
        {
            "first_probe": lag("slot", default=-1).over(window.orderBy("slot")) + 1,
            "multiple_schemas": ~F.min("schema_id")
            .over(window)
            .eqNullSafe(F.max("schema_id").over(window)),
        }
    ).withColumn("probe", explode(sequence("first_probe", "slot")))
    probe_offset = col("low") + col("probe") * col("step")
    return probes_df.select(
        *PARTITION,
        probe_offset.alias("probe_offset"),
        col("hit").alias("msg_offset"),
        "schema_id",
        "multiple_schemas",
    )


def decode_framed(
    messages: DataFrame, registry: DataFrame, schema: StructType | str
) -> DataFrame:
    """Decode framed Avro values into the columns of ``schema``, using each message's writer schema.

    Adds ``schema_id``, the decoded fields (null if missing from the writer schema) and ``outcome``: ``tombstone``,
    ``unframed``, ``unknown_schema``, ``corrupt`` or ``decoded``. Invalid messages never raise an error.
    """
    value = col("msg_value")
    decoded_df = _with_decoded_fields(
        messages.withColumn("schema_id", wire.extract_frame_schema_id(value)), registry
    )
    outcome = (
        when(value.isNull(), "tombstone")
        .when(col("schema_id").isNull(), "unframed")
        .when(col("_registered").isNull(), "unknown_schema")
        .when(col("_fields").isNull(), "corrupt")
        .otherwise("decoded")
    )
    return decoded_df.select(
        *messages.columns,
        "schema_id",
        outcome.alias("outcome"),
        *map(_to_typed_column, to_struct_type(schema)),
    )


def format_export_lines(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Format each message as a pipe-delimited ``line`` whose contents depend on its ``kind``.

    ``avro`` lines contain the record's fields and the schema ID. ``failed`` lines, for messages that have a schema
    ID but cannot be decoded, contain an error marker, the offset and the hex-encoded value. ``raw`` lines contain
    the offset, timestamp, key and value.
    """
    value = col("msg_value")
    offset = col("msg_offset")
    # Keep the schema ID as a string so that one that overflows a bigint marks the message as failed, not raw.
    declared_id = coalesce(
        wire.extract_frame_schema_id(value).cast("string"),
        wire.extract_header_schema_id(col("headers"), None),
    )
    identified_df = evaluate_once(messages, _claimed=declared_id).withColumn(
        "schema_id", col("_claimed").try_cast("bigint")
    )
    is_raw = col("_claimed").isNull()
    is_decoded = col("_fields").isNotNull()
    lower_case_hex = translate(F.hex(value), "ABCDEF", "abcdef")
    line = (
        when(
            is_raw,
            wire.format_pipe_record(
                offset, epoch_millis(col("msg_ts")), col("msg_key"), value
            ),
        )
        .when(
            is_decoded,
            wire.format_pipe_record_from_array(
                array_append("_fields", col("schema_id").cast("string"))
            ),
        )
        .otherwise(
            wire.format_pipe_record(
                lit("DESERIALIZATION_FAILED"), offset, lower_case_hex
            )
        )
    )
    kind = when(is_raw, "raw").when(is_decoded, "avro").otherwise("failed")
    return _with_decoded_fields(identified_df, registry).select(
        *MESSAGE_ID_COLUMNS, kind.alias("kind"), line.alias("line")
    )


def _schema_id() -> Column:
    return wire.schema_id(col("msg_value"), col("headers"))


def _with_decoded_fields(messages: DataFrame, registry: DataFrame) -> DataFrame:
    avro_schemas = (
        broadcast_if_small(registry)
        .where(col("schema_type") == "AVRO")
        .select(
            "schema_id",
            lit(True).alias("_registered"),
            avro.field_names(col("schema_text")).alias("_names"),
            avro.field_types(col("schema_text")).alias("_types"),
        )
    )
    payload = when(col("_types").isNotNull(), wire.extract_payload(col("msg_value")))
    joined_df = messages.join(avro_schemas, "schema_id", "left")
    return evaluate_once(joined_df, _fields=avro.decode_fields(payload, col("_types")))


def _to_typed_column(field: StructField) -> Column:
    text = get("_fields", (array_position("_names", field.name) - 1).cast("int"))
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return from_json(text, field.dataType).alias(field.name)
    value = (
        unhex(text)
        if isinstance(field.dataType, BinaryType)
        else text.try_cast(field.dataType)
    )
    return value.alias(field.name)
