"""Column helpers: pure Spark expressions shared by the operators."""
