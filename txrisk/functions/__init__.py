"""Column expressions: calendar parts, cleaning, rule predicates, scoring,
text formatting and parsing of delivered text. All are native Spark
expressions, so they stay inside whole-stage code generation."""
