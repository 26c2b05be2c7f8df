"""voltlake operators."""
