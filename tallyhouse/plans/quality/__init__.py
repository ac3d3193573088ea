"""Data tests and profiles of the bank sources, the staging views and the marts."""
