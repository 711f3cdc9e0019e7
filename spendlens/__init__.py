"""spendlens: procurement award anomaly analytics on Spark.

The library turns a raw award feed into a cleaned star schema, scores every
award with a per-category z-score and a distributed isolation forest, explains
each flag, and produces the review, audit, data-quality and exploratory tables
an analyst team works from.  Every step is a function from DataFrames to
DataFrames, so Catalyst sees one plan per job.
"""

__version__ = "0.1.0"
