"""functions of the tradewind library."""
