"""Column expressions shared by the jobs: JSON bodies, text and keys."""
