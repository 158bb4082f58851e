"""Checkpointed streaming jobs and their idempotent sinks."""
