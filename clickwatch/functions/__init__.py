"""Column expressions: payload decoding and time arithmetic."""
