"""Reports and write operations for stores, categories, products and inventory."""
