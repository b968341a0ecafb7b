"""Web archives: WARC records in WACZ-style ZIP packages, accessed with byte-range reads."""
