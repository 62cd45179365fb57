"""Structured Streaming versions of the failure log, code usage, code release and request jobs."""
