"""Reusable DataFrame operators: filters, reshaping, aggregates, rankings, versions, graphs and sketches."""
