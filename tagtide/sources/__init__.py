"""Reading input tables and landed pages; writing snapshot and metric tables."""
