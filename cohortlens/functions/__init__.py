"""Column expressions shared by the operators: keys, revenue rounding and
labels, tenure, experiment age and top-coding.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""
