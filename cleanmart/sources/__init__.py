"""I/O for input tables, CSV imports and exports, the warehouse and scratch space."""
