"""Batch enrichment of postings with seniority, with or without calling the service."""
