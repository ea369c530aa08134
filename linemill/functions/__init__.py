"""Column expressions for splitting, trimming and parsing text. All run natively in the JVM."""
