"""Data sources and sinks: export files, date partitions, the catalog and the run ledger."""
