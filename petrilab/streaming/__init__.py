"""Streaming jobs that incrementally update shared tables from a landing folder.

Corrections arrive weeks late and late data must never be dropped, so no watermark can bound
Spark's state store. State is kept in the published tables instead. Every write records its
micro-batch ID, so a job can be stopped at any point and restarted without data loss or
duplicates.
"""
