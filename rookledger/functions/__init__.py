"""Column expressions for results, calendar months, the Elo formula and CSV fields."""
