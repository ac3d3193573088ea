"""Source schemas, schema-validating readers, and output tables."""
