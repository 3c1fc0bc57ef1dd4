"""Readers and writers: Parquet tables, CSV exchange files, export lines, trial stores."""
