"""Data-quality checks for input rows with invalid or unmatched keys and codes."""
