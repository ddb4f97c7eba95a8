"""Generic file ingestion: profiling, schema inference, date formats and rows dropped by cleaning."""
