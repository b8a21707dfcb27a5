"""plans of the tradewind library."""
