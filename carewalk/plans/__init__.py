"""Year-over-year health plan analysis: enrollees affected by plan terminations, and deductible changes."""
