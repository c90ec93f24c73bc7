"""Approximate volume metrics for monitoring, computed from compact sketches and aggregates."""
