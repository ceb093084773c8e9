"""Column expressions. All use Spark built-in functions and are safe under ANSI mode."""
