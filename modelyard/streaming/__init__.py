"""Structured Streaming jobs.

Each job reads input tables as file streams and incrementally updates a stored table. By default it processes all
available files, stops, and returns that table. When restarted with the same ``output``, it resumes where it left off.
The ``<job>.sql`` file next to each job defines its expected final result in DuckDB SQL.
"""
