"""Operators for preparing training corpora: one module per operator, `jobs` for running them on tables."""
