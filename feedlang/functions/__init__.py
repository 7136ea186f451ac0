"""Column expressions used by the operators; all evaluate inside the JVM."""
