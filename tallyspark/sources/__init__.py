"""Readers and writers: source tables, landed CSV lines, JSON documents, keyed text, CSV and JSON sinks."""
