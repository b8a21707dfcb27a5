"""sources of the tradewind library."""
