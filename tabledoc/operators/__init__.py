"""DataFrame transformations that stay distributed even under heavy key skew."""
