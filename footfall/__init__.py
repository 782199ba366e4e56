"""Footfall: web-behaviour analytics on Spark.

Ingests an online shop's event log, filters out bot traffic, maintains daily dashboard tables,
and analyses channels, sessions, pages and attacks in batch and streaming jobs.
"""

__version__ = "0.1.0"
