"""Gold layer: a star schema of customers, products and sales."""
