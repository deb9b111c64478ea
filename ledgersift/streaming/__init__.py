"""Structured Streaming jobs. Each resumes from its checkpoint, so it can be stopped at any time."""
