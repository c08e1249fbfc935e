"""Column expressions that run natively in the JVM and never raise on malformed data."""
