"""Reading play logs and tables, writing labels, and versioned tables."""
