"""Data-breach and exploited-vulnerability analytics on Apache Spark.

``plans`` and ``model`` define the DataFrame transformations. ``jobs`` and ``streaming`` use them
to update warehouse tables, and ``queries`` runs any of these against a directory of Parquet
tables. ``functions``, ``operators`` and ``sources`` provide shared utilities.
"""

__version__ = "0.1.0"
