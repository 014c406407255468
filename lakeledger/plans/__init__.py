"""Table-level jobs: each builds one table from others as a DataFrame plan."""
