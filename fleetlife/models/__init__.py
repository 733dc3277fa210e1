"""Degradation and remaining useful life models, one per dataset, fitted in a single Spark job.

Spark aggregates the readings into bounded-size summaries, and tasks fit the models on those alone.
"""
