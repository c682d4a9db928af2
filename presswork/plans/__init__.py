"""Multi-step jobs that read tables, run operators and store their results."""
