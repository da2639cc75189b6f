"""Column expressions shared by the operators: text decoding, tokens, paths, times."""
