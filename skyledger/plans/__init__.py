"""The jobs, one module per subject: segments, financials, fares, economics, reports and more."""
