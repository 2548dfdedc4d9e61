"""Batch jobs that validate their input, write their output and report the results."""
