"""Column expressions shared by the jobs: scoring, labels and rounding."""
