"""Estimates and predictive models of lateness, repeat purchases and demand."""
