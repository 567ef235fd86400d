"""Income by ZIP code and its relationship to incident rates."""
