"""Column expressions shared by the reports; all JVM-side except text folding."""
