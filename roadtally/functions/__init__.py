"""Column expressions shared by all jobs: timestamp arithmetic, measures, labels and JSON handling."""
