"""Proposal status and lifecycle, derived from the month-end document snapshots."""
