"""Sources and sinks: Parquet tables, text, SequenceFile, Avro, JDBC, documents, cells, catalog."""
