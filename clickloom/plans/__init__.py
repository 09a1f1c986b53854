"""End-to-end ETL jobs for loading, reporting and table maintenance."""
