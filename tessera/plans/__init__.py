"""Jobs built from the operators: silver cleaning, dimensions, facts, star schema, sheets, audits."""
