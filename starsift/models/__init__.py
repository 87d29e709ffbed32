"""Learned models. Each either has a fixed size, independent of the data volume, or is stored in distributed tables."""
