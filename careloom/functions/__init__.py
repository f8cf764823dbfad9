"""Column expressions. All of them run in the JVM and none of them starts a job."""
