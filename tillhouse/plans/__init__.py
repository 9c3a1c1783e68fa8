"""Business logic for the silver and gold layers, as DataFrame transformations."""
