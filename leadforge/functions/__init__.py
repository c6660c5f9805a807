"""Column expressions for the extraction and cleaning rules (all JVM-side)."""
