"""Column expressions and SQL fragments for log text, timestamps and JSON. All of them run in the JVM."""
