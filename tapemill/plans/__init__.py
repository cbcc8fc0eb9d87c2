"""Batch jobs that write output: the tier CVD job, tape ingestion, and repair of stored tables."""
