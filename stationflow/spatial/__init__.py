"""Spatial queries over neighbouring stations, using grids that adapt to station density."""
