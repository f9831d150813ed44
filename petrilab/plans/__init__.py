"""Batch jobs, organized by domain.

Jobs that read named datasets take ``(spark, root)``, where ``root`` is the shared collection
containing them. Jobs that read plain files take their directory tree. All jobs return a DataFrame.
Jobs that also write tables, models or reports take ``output``, the collection to publish to,
which defaults to a new folder in shared storage.

A ``.sql`` file next to a job is an independent reference implementation in DuckDB SQL, and the
tests check the job's result against it.
"""
