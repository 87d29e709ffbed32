"""Column expressions. All run inside the JVM and give the same result with ANSI mode on or off."""
