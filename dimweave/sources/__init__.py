"""Data sources and sinks: landing folders, JSON Lines and catalog tables."""
