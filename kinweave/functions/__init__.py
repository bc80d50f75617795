"""Column expressions for cleaning, phonetic codes, blocking keys and pair comparison."""
