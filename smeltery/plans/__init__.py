"""Jobs that load and publish the warehouse layers."""
