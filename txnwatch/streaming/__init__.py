"""Structured Streaming jobs. Each takes its input streams, a store and a `StreamRun`."""
