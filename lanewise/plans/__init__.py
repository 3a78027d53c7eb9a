"""Predefined queries that each apply an operator to the tables in a data directory."""
