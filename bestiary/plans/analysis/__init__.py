"""Analytics beyond the data marts: creature stats and the creature-move graph."""
