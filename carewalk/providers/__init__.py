"""Data profiling, benchmarks and models for the provider table."""
