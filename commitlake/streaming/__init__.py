"""Structured Streaming jobs for incoming commits and container logs."""
