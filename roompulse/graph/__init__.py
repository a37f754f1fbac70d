"""The friend graph and the algorithms that run on it."""
