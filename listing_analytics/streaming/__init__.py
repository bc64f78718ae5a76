"""Structured Streaming jobs over landed tables, restartable from their checkpoints."""
