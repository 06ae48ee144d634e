"""Jobs built from the operators: silver, gold, dashboard, fleet, quality."""
