"""Column expressions for parsing, formatting and comparing cell values. All run natively in the JVM."""
