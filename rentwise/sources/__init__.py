"""Readers and writers: the Parquet lake, the message log, CSV files, JDBC tables and the keyed store."""
