"""Feature preprocessing, the two classifiers and their decision thresholds."""
