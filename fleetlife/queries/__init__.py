"""Predefined analyses of a fleet data directory, each a function of ``(spark, data_dir)``.

They apply the operators with default settings to the tables in :mod:`fleetlife.sources.tables`.
Queries that persist output write to a new directory under ``spark.checkpoint.dir``; call the job
or model directly to choose the output path.
"""
