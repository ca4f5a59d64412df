"""Reports on pricing, seasonality, logistics, reviews, buyers and product assortment."""
