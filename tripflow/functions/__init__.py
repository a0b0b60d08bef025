"""Column expressions shared by the jobs: time literals, row ids, numbers, JSON."""
