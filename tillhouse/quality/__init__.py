"""Data-quality reports on raw files and bronze tables."""
