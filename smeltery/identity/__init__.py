"""Identity resolution: find and merge customer ids that belong to the same person."""
