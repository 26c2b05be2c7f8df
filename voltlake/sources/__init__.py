"""voltlake sources."""
