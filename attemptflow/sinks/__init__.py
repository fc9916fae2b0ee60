"""Sinks: the partitioned table store, write constraints and CSV export."""
