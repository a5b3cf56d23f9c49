"""Batch jobs. Each atomically publishes all its tables to a `Store` as one version."""
