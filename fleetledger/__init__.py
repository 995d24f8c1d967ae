"""Freight cost analytics on Spark: market rates, earlier carrier costs and the fleet balance."""
