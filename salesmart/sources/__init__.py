"""Sources and sinks: file listing and landing, CSV/JSON scans, the table lake."""
