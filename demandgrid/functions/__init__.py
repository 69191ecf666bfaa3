"""Column expressions that run in the JVM and tolerate dirty input."""
