"""Business logic as DataFrame transformations. Operators do not take file paths."""
