"""Column expressions that are independent of the session's time zone and ANSI mode."""
