"""Sources: stored tables, landed API responses and the HTTP data source."""

from attemptflow.sources.api import (
    RECORD_KEYS,
    api_records,
    chosen_responses,
    page_choices,
    rejection_reasons,
    staged_rows,
    week_readiness,
)
from attemptflow.sources.tables import TABLE_NAMES, TableFolder, read_table, table_path

__all__ = [
    "RECORD_KEYS", "TABLE_NAMES", "TableFolder", "api_records", "chosen_responses",
    "page_choices", "read_table", "rejection_reasons", "staged_rows", "table_path",
    "week_readiness",
]
