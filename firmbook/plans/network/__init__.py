"""Network analysis of ownership, shared partners and shared addresses."""
