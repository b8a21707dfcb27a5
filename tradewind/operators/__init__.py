"""operators of the tradewind library."""
