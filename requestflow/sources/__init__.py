"""Inputs and outputs: API pages, the landing folder, published tables."""
