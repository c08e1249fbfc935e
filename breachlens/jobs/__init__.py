"""Batch jobs that write files, tables and models. To recover an interrupted job, rerun it."""
