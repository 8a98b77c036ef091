"""CRM exports, uploads and contact change processing."""

from loadwright.plans.crm.changes import (
    crm_apply_changes,
    crm_change_results,
    crm_upsert_by_external_id,
)
from loadwright.plans.crm.exports import (
    crm_filtered_export,
    crm_object_extract,
    crm_typed_export,
    daily_signup_activity,
)
from loadwright.plans.crm.uploads import crm_batched_upload, crm_upload_format

__all__ = [
    "crm_apply_changes",
    "crm_batched_upload",
    "crm_change_results",
    "crm_filtered_export",
    "crm_object_extract",
    "crm_typed_export",
    "crm_upload_format",
    "crm_upsert_by_external_id",
    "daily_signup_activity",
]
