"""Device classifiers: training, tuning, scoring and persistence."""
