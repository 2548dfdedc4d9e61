"""Experiment and model tracking: the run log, model registry and scoring history."""
