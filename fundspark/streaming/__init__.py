"""Structured Streaming jobs that apply the batch operators to data as it arrives."""
