"""Batch jobs: loads, reports, quality checks, analyses and models."""
