"""Tests for the tallyhouse library."""
