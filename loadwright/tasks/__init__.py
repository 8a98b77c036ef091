"""Standalone, source-agnostic tasks that can be fully defined in a configuration file.

Unlike the jobs in ``plans``, which are tied to the platform's tables, tasks have configurable inputs and outputs.
Each takes a SparkSession and keyword arguments, and returns its results or counts as a DataFrame.

A ``source`` is either a path, with the format inferred from its extension, or a mapping of arguments for
``datasets.read_source``.
"""

from loadwright.tasks.checks import (
    check_columns,
    check_conditions,
    find_files,
    profile,
    validate,
)
from loadwright.tasks.databases import (
    import_database,
    load_table,
    register_partitions,
    run_sql,
)
from loadwright.tasks.folders import (
    compress_files,
    ingest_new_files,
    land_next_files,
    pack_folder,
    rotate_landing,
    sync_folder,
    unpack_folder,
)
from loadwright.tasks.messaging import export_kafka_topics, publish_messages, push_rows
from loadwright.tasks.publishing import (
    compact_table,
    export,
    protect_columns,
    publish_extract,
    rows_to_text,
    write_key_delta,
)

TASKS = {
    task.__name__: task
    for task in (
        check_columns,
        check_conditions,
        compact_table,
        compress_files,
        export,
        export_kafka_topics,
        find_files,
        import_database,
        ingest_new_files,
        land_next_files,
        load_table,
        pack_folder,
        profile,
        protect_columns,
        publish_extract,
        publish_messages,
        push_rows,
        register_partitions,
        rotate_landing,
        rows_to_text,
        run_sql,
        sync_folder,
        unpack_folder,
        validate,
        write_key_delta,
    )
}
