"""Structured Streaming jobs over landing folders.

A landing folder receives one file per landed source file over time. Every
job here reads it as a file stream with a durable checkpoint, so each file is
processed once across stops and restarts, and writes through an exactly-once
path (Spark's file sink, or ``foreachBatch`` writes keyed by batch id, which
a replayed batch overwrites with the same content).
"""
