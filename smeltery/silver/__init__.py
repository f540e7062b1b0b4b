"""The silver layer: typed, decoded and deduplicated tables."""
