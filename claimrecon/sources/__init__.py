"""Input tables, scans and sinks: tables, CSV exports and imports."""
