"""Risk scoring, and analyses and models of delinquency by client and loan characteristics."""
