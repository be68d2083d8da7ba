"""Statistical models of profit, demand and product segments, all fitted by distributed aggregation."""
