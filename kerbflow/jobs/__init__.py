"""Batch jobs that maintain stored tables. Each can be safely rerun or resumed."""
