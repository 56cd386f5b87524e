"""Sessions, shared storage and the guards that keep jobs safe on a cluster."""
