"""DataFrame-to-DataFrame operators: ingest, filters, search, edits, validation, memory."""
