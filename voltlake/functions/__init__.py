"""voltlake functions."""
