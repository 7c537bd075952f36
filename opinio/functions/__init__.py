"""Column expressions used by the operators: tokens, cleaning, numbers, dates, digests."""
