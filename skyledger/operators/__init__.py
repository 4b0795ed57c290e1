"""Generic DataFrame operators: pool allocation, ranking and runs, graph components, least squares."""
