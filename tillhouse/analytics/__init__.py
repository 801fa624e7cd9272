"""Business reports built on clean sales and the order fact table."""
