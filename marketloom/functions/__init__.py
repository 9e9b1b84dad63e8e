"""Column expressions for text, numbers, dates, arrays, URLs, JSON and HTML."""
