"""Readers and writers. None of them deletes or overwrites a file."""
