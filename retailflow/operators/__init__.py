"""DataFrame transforms; each takes and returns a DataFrame."""
