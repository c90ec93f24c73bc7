"""Batch jobs that write tables. Each can be interrupted at any point and safely restarted."""
