"""Data sources and sinks: input tables, provider files, the holdings store and CSV exports."""
