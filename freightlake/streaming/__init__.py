"""Structured Streaming jobs. Each resumes from its checkpoint and writes batches exactly once."""
