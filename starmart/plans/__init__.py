"""DataFrame plans that build the marketplace warehouse's staging tables, dimensions and facts from raw sources."""
