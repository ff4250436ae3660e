"""Readers and writers: lake tables, JDBC sources, workbook files, feature sinks."""
