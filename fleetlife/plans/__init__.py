"""Reusable Spark execution patterns that keep operator workloads balanced at any scale."""
