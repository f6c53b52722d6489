"""Structured Streaming runners: topic streams in, checkpointed exactly-once sinks out."""
