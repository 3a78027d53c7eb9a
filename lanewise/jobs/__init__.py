"""Batch jobs that write their results and can be rerun or resumed."""
