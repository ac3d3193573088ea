"""Finance dashboard datasets and the panels that filter and aggregate them."""
