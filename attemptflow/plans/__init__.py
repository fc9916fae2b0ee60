"""Composite jobs: each one a short sequence of Spark plans and table writes."""
