"""Data I/O: schemas, tables, CSV, date partitions and the shared working directory."""
