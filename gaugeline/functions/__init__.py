"""Column expressions that use only Spark's built-in functions and work with ANSI mode on or off."""
