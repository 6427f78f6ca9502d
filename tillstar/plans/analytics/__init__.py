"""Star schema analytics: rankings, trends, market baskets, estimates and entity resolution."""
