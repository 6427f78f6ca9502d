"""Data model: the flat sales record, the star schema and its load metadata tables."""
