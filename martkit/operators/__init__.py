"""Generic DataFrame-in, DataFrame-out operators.  They take column names and
rule objects, so they work on any table, and they stay lazy unless noted."""
