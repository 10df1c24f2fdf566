"""Column expressions shared by the operators: scores, severities, ids, text and vectors."""
