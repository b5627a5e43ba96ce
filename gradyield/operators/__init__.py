"""Generic DataFrame operators that Spark lacks. They take column names and are source-agnostic."""
