"""Models trained on cleaned sales, the order fact table and the product catalogue."""
