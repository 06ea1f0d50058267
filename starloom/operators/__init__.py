"""Generic DataFrame-to-DataFrame operators the warehouse is composed of."""
