"""Table schemas, readers, writers and raw-line parsers."""
