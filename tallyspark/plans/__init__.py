"""End-to-end jobs. Each job is a function of ``(spark, source, ...)`` that returns a lazy DataFrame."""
