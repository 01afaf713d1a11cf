"""Column expressions shared by the jobs: features, JSON codec and formats."""
