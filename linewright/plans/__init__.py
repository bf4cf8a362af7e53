"""Complete jobs: each reads a folder of tables, runs end to end and returns a DataFrame."""
