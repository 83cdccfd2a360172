"""Batch jobs and analyses built from the operators and sources."""
