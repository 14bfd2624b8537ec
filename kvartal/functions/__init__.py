"""Column-expression building blocks shared by the jobs (all JVM-side, no Python UDFs)."""
