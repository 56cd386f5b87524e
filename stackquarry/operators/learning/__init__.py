"""Models over rows that are sets of string ``items``. All are trained on the cluster, using the full input."""
