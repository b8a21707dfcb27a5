"""streaming of the tradewind library."""
