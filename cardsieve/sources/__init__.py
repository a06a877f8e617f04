"""Data sources and sinks: landing directories, feed files, settings and stored tables."""
