"""Column expressions, plus per-clip and per-word helpers that run on executors."""
