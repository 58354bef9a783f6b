"""Package part of basketlens."""
