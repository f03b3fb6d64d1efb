"""Nearest-neighbour search and matrix products over sparse and dense vectors."""
