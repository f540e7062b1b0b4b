"""Tests for shuffle, sort and write behaviour when tables are too large to broadcast."""
