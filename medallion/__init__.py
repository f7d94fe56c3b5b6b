"""Layered loading of monthly taxi-trip files on Spark: bronze, silver and gold.

Modules: ``schema`` (layer schemas), ``functions`` (column expressions),
``sources`` (landing rows and listings), ``operators`` (conform, silver rules,
metrics, reports), ``plans`` (tables and load jobs), ``streaming`` (file streams)
and ``jobs`` (ready-to-run jobs over a folder of landing tables).
"""
