"""Models trained on human-labelled or unlabelled data."""
