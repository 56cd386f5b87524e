"""Nearest-neighbour search by cosine similarity. Inputs must have an ``id`` and a valid ``vector``."""
