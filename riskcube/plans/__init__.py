"""Batch jobs that compose operators, write their outputs and report the results."""
