"""Triggered streams: each run processes new data since its last checkpoint, then stops."""
