"""Optional dimensional modelling patterns that extend the core star schema in separate tables."""
