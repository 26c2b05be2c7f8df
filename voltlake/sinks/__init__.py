"""voltlake sinks."""
