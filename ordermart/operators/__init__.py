"""Domain-agnostic DataFrame operators, each designed to tolerate key skew."""
