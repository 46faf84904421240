"""Column expressions, all made of built-in functions that run inside the JVM."""
