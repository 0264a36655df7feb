"""Typed records extracted from enforcement articles, and the reports built on them."""
