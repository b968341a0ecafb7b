"""End-to-end jobs that combine sources, operators and streams and write their results to tables."""
