"""Column-expression helpers used inside the operators (all JVM-side)."""
