"""Column-level functions: exact rounding, analytics formulas, name keys, formats."""
