"""Sources: stored tables, landed pages and record scans."""

from dealbook.sources.pages import (
    ingest_delete_pages, ingest_record_pages, ingest_user_pages, land_records,
)
from dealbook.sources.records import field_catalog, field_profile, live_records, module_census
from dealbook.sources.tables import CrmTables, read_table

__all__ = [
    "ingest_delete_pages", "ingest_record_pages", "ingest_user_pages", "land_records",
    "field_catalog", "field_profile", "live_records", "module_census", "CrmTables",
    "read_table",
]
