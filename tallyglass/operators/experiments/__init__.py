"""A/A and A/B analysis of per-user ratio metrics."""
