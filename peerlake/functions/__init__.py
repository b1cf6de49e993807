"""Column expressions for text, timestamps and the TSV format. All run inside the JVM."""
