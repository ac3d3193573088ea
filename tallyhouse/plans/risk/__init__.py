"""Compliance analytics on top of the warehouse: risk rules, investigations and scoring."""
