"""Reports on the web shop: orders, payments, customers and revenue."""
