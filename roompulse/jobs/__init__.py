"""Batch jobs that run operators and maintain their output tables."""
