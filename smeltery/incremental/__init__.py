"""Jobs that merge new records and change data capture (CDC) events into stored tables."""
