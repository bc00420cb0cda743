"""Structured Streaming jobs over the request log and the request stream.

Every job reads a folder of files with a declared schema, keeps its progress
in a checkpoint folder and writes with a sink that is exactly-once on
restart, so it can be stopped and resumed without losing or repeating rows.
"""
