"""Baseball jobs built from the generic operators: facts, loads and reports."""
