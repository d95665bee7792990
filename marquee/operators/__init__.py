"""Reusable DataFrame operators: row cleaning, grouping helpers, graphs and models."""
