"""Statistical models for categories, fair prices, price levels, tiers and forecasts."""
