"""The mart: dimensions, facts, checks and analyses."""
