"""Output sinks: Parquet tables, databases, workbooks and loader text files."""
