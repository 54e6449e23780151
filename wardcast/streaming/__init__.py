"""Structured Streaming implementations of the loads, marts and alerts."""
