"""Table readers with declared schemas and the delivery ledger store."""

from clickback.sources.tables import Sources, load_sources, read_table, scan_sources

__all__ = ["Sources", "load_sources", "read_table", "scan_sources"]
