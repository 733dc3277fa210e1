"""Spark SQL expression builders that centralise the library's numeric conventions.

The helpers take and return SQL strings. A plan over 21 sensors has hundreds of expression
nodes, and a SQL string needs one JVM call, whereas ``Column`` objects need one per node.
Feature names must therefore be plain SQL identifiers.
"""
