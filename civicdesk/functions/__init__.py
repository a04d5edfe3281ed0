"""Column expressions: dates, JSON, storage keys, statuses, text, rates and geometry."""
