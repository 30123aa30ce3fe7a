"""Batch jobs that write to topics and stores. Each is safe to rerun after a failure."""
