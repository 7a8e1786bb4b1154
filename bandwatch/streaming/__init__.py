"""Structured Streaming jobs that checkpoint their progress and resume from it on restart."""
