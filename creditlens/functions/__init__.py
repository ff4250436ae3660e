"""Column expressions and the rule tables they are parameterised with."""
