"""Batch and streaming analytics on Spark for Games entry records and a film and TV catalog.

The package is organised by layer:

* ``sources`` reads and writes the tables, landed CSV lines, JSON documents and keyed text results;
* ``functions`` holds column expressions (decoding, list splitting, medal flags);
* ``operators`` holds reusable DataFrame operators (filters, aggregates, rankings, versions, graphs, sketches);
* ``plans`` holds the end-to-end jobs, each a function of ``(spark, source, ...)`` returning a DataFrame;
* ``streaming`` holds the Structured Streaming jobs.
"""

__version__ = "0.1.0"
