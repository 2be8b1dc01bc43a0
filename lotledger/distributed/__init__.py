"""Order-dependent and graph computations that stay parallel under heavy key skew."""
