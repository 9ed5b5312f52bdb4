"""Structured Streaming over landed order files, with checkpointed, replay-safe Parquet sinks."""
