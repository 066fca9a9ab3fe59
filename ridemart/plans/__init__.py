"""Jobs composed from the operators: the star schema, reports, checks and refreshes."""
