"""Data profiling, validation and cleaning."""
