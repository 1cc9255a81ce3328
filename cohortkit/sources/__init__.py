"""Input tables, validation and output sinks."""

from cohortkit.sources.schemas import DECLARED, EXTRAS, INPUT_TABLES
from cohortkit.sources.tables import Tables, scan_table
from cohortkit.sources.validate import validate_inputs
from cohortkit.sources.versions import latest_versions, upsert_current_versions

__all__ = [
    "DECLARED", "EXTRAS", "INPUT_TABLES", "Tables", "scan_table", "validate_inputs",
    
    "latest_versions", "upsert_current_versions",
]
