"""Structured Streaming jobs over the order feed. Each resumes from its own checkpoint."""
