"""End-to-end jobs: read the tables, run the operators, write the results."""
