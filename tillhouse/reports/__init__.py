"""Business reports over the current sales and the star schema."""
