"""Column expressions. All of them are evaluated in the JVM, in batch and streaming queries."""
