"""Bronze layer: raw source records, validated against their declared schemas and otherwise unchanged."""
