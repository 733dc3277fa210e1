"""Analyses implemented as transformations on DataFrames of readings.

Each dataset is analysed independently. Unless an operator documents otherwise, null and
non-finite values are skipped, rows are not deduplicated, and undefined results are null.
"""
