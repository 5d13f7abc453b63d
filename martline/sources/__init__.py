"""Readers and writers at the edges of the jobs: document collections,
layered warehouse tables, CSV and text files, JDBC tables and message topics."""
