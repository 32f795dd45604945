"""Reusable DataFrame transformations. They are independent of paths; ``plans`` connects them to storage."""
