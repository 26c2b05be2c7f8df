"""voltlake streaming."""
