"""Column expressions for parsing dirty text, date keys and list-valued fields. All run in the JVM."""
