"""Data quality checks that replace database constraints, and repairs for the violations found."""
