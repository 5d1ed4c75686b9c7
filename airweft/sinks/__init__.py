"""Output sinks: CSV and JSON exports, keyed tables and the versioned feature table."""
