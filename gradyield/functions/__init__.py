"""Column expressions for data cleaning. They never raise on bad input, regardless of ANSI mode."""
