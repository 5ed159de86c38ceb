"""DataFrame-to-DataFrame operators: normalising, marts, quality, privacy, exploration and statistics."""
