"""Streaming jobs that incrementally update results from feeds."""
