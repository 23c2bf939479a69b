"""Approximate queries over bounded-size sketches, which avoid rescanning the dumps."""
