"""End-to-end jobs: they read tables, run the operators and write results."""
