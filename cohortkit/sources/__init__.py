"""Table sources: declared schemas, checked loading, curated writes, inline code tables."""

from cohortkit.sources.schemas import CLINICAL_TABLES, DECLARED, KNOWN, SchemaMismatch
from cohortkit.sources.tables import ClinicalTables, load_table, write_curated

__all__ = [
    "CLINICAL_TABLES", "DECLARED", "KNOWN", "ClinicalTables", "SchemaMismatch", "load_table",
    "write_curated",
]
