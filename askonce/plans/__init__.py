"""Batch jobs on postings, grouped by topic, alongside reference SQL for their expected results."""
