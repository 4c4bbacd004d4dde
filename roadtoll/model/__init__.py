"""Feature preparation, model training and evaluation."""
