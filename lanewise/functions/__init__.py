"""Shared helpers for business definitions, dates, rounding, formatting and joins."""
