"""Entry points that run each job or report on a folder of Parquet tables: ``query(spark, folder)``.

The folder follows the layout in ``breachlens.sources.dataset`` and is treated as read-only. Queries
that write data run the production job on a working copy in the scratch folder and return its
output. ``sql`` provides reference implementations of many queries for testing.
"""
