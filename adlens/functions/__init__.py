"""Column expressions shared by the jobs. All but the formatter of report lines stay inside the JVM."""
