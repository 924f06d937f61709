"""DataFrame operators shared across jobs. All return exact results even under heavy key skew."""
