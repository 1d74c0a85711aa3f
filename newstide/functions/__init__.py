"""Column expressions: text cleaning, parsing, calendar fields, scores and popularity levels."""
