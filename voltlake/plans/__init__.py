"""voltlake plans."""
