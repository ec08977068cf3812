"""Column expressions shared by the jobs; all run in the JVM under code generation."""
