"""Read-only reports on a corpus, its ratings and the scoring model."""
