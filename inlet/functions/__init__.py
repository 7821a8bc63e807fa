"""Column expressions shared by sources, operators and jobs. All run inside the JVM."""
