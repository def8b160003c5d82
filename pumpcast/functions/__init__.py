"""Column expressions: they take and return columns and run in the JVM."""
