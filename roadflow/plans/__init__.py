"""Batch jobs that read input paths, compose operators and publish results in a single commit."""
