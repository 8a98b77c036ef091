"""Object store maintenance jobs: file landing, sync, monitoring, archiving and retention."""

from loadwright.plans.storage.archiving import (
    batch_archive_report,
    extract_archive_index,
    retention_expiry,
)
from loadwright.plans.storage.bundles import bucket_bundle_export
from loadwright.plans.storage.landing import (
    bucket_ingest_copy,
    landing_delivery_cycle,
    landing_rotation,
    mainframe_file_landing,
)
from loadwright.plans.storage.mirrors import copy_verification, directory_sync
from loadwright.plans.storage.watches import file_pattern_watch

__all__ = [
    "batch_archive_report",
    "bucket_bundle_export",
    "bucket_ingest_copy",
    "copy_verification",
    "directory_sync",
    "extract_archive_index",
    "file_pattern_watch",
    "landing_delivery_cycle",
    "landing_rotation",
    "mainframe_file_landing",
    "retention_expiry",
]
