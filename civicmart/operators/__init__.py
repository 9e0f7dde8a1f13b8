"""Feed-agnostic DataFrame operators, designed to tolerate data skew from a hot key."""
