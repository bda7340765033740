"""Column expressions: cleaning rules, calendar, guarded arithmetic, distributed ranks."""
