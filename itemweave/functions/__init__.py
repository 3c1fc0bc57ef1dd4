"""Column functions: seeded draws, configuration keys, run-log text."""
