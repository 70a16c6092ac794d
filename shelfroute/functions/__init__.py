"""Column expressions shared by the jobs. All run in the JVM unless noted otherwise."""
