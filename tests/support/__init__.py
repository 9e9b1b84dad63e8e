"""Test data, unoptimized reference implementations of the jobs, and comparison helpers."""
