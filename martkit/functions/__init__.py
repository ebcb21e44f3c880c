"""Column transforms: strings, hashes, dates, numbers and URLs, all native Spark expressions."""
