"""Column functions. Each returns null for invalid input and never raises on bad data."""
