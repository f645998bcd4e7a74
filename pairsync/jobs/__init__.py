"""Scheduled jobs. Each job reads from and writes to a ``Warehouse`` and is safe to rerun at any time."""
