"""Dependency graphs. Each node is a resource in a program, with an edge to every other resource it references."""
