"""Batch jobs that chain operators, write output tables and return a report."""
