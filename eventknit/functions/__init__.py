"""Column expressions for timestamps, JSON and event type bitmasks."""
