"""Structured Streaming jobs: the live feature job and its helpers."""
