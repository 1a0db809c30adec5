"""Readers and writers: Parquet tables, VCF lines, delimited files and JDBC."""
