"""Relational, graph and pattern mining operators that stay parallel under heavy key skew."""
