"""The alert job as a DataFrame pipeline that supports both batch and streaming input."""
