"""Knowledge base ingestion: staging, page extraction, chunking and embedding."""

from loadwright.plans.knowledge.pages import (
    binder_page_text,
    document_sidecar_metadata,
    library_page_sections,
    model_reply_sections,
    page_image_sections,
    page_security_tags,
    pdf_page_text,
)
from loadwright.plans.knowledge.staging import (
    binder_blob_export,
    binder_text_documents,
    knowledge_base_union,
)
from loadwright.plans.knowledge.vectors import (
    document_chunks,
    document_embeddings,
    document_vector_load,
    pdf_vector_load,
    section_vector_load,
)

__all__ = [
    "binder_blob_export",
    "binder_page_text",
    "binder_text_documents",
    "document_chunks",
    "document_embeddings",
    "document_sidecar_metadata",
    "document_vector_load",
    "knowledge_base_union",
    "library_page_sections",
    "model_reply_sections",
    "page_image_sections",
    "page_security_tags",
    "pdf_page_text",
    "pdf_vector_load",
    "section_vector_load",
]
