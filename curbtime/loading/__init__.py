"""Jobs that write to the warehouse: ingest files, rebuild derived tables and store zones."""
