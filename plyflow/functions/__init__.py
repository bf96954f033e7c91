"""Native column expressions for JSON, text, clocks, dates and results."""
