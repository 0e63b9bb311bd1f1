"""Models trained on the words in shop documents and category names."""
