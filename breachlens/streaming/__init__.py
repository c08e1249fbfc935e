"""Structured Streaming jobs that keep stored tables up to date as input arrives.

Late, duplicate and out-of-order input is handled without data loss. Every job produces the same
tables regardless of micro-batch boundaries, and resumes from its checkpoint on restart.
"""
