"""Column expressions. All modules except `vectors` use only built-ins, which run in the JVM."""
