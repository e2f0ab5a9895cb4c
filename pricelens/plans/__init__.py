"""End-to-end jobs built from the operators, and one entry point per query."""
