"""DataFrame-to-DataFrame operators, parameterized by key, sequence and payload type."""
