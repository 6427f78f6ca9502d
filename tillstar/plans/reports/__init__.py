"""Report marts and ad hoc queries for items, buyers, periods, outlets and vendors."""
