"""Domain-agnostic DataFrame operators, parameterised by keys and sort order."""
