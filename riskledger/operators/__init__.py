"""DataFrame-to-DataFrame operators: cleaning, windows, rules, merges, reports and checks."""
