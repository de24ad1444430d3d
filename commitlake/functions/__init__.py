"""Column expressions for text, time, JSON and ratios. All of them run inside the JVM."""
