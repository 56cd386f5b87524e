"""Queries that analyze programs' cloud resources: types, dependencies, settings and change history."""
