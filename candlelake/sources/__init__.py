"""Readers and writers for landing tables, lake tables, vendor responses, topics and exports."""
