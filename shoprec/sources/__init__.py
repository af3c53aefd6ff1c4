"""Readers and writers: input tables, text logs, CSV/TSV files and JDBC stores."""
