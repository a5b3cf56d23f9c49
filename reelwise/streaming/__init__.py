"""Structured Streaming jobs. Each publishes one version of its store per micro-batch.

Every job takes a streaming DataFrame and returns the started query. Without an `interval`, it
processes all available data and stops; on restart, it resumes from its checkpoint. No job uses a
watermark, because ratings never expire and late data must not be dropped.
"""
