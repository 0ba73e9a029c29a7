"""Batch jobs that combine operators with warehouse I/O. Every job is safe to rerun after an interruption."""
