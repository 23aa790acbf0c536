"""Common queries and lookups, each a worked example of one technique used in the reports.

Use them as a starting point for a new analysis: every recipe implements its technique in a way
that scales to large, skewed tables.
"""
