"""LLM inference from Spark tasks."""
