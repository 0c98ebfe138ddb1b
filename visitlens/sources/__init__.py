"""Readers and writers at the edges of the jobs: tables, text, CSV, JDBC, topics."""
