"""Models trained on the papers: research areas, a map of the field, classifiers and topic models."""
