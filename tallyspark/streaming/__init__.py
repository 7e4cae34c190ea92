"""Structured Streaming jobs that keep tables and tallies up to date as entries and documents arrive."""
