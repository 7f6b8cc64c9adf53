"""Utilities for load balancing and fault tolerance on large, skewed tables."""
