"""DataFrame -> DataFrame transforms over the forum tables."""
