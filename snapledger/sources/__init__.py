"""Data sources and sinks: input tables, the archive, workbooks and the stored ledger."""
