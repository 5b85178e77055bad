"""Structured Streaming jobs over the probe log.

Each job reads the probe log as a file stream, keeps its state in Spark's state
store or in committed tables, and survives restarts from its checkpoint.
"""
