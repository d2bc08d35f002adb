"""Tests for the candlelake library."""
