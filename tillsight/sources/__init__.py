"""Table sources and sinks: typed scans, publishing, seeding, CSV and JSON output."""
