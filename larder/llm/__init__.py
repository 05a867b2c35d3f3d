"""Operators that prepare text for training: cleaning, de-duplication, packing and sharding."""
