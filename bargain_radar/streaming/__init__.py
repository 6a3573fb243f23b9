"""Structured Streaming jobs and utilities for replaying historical data through them."""
