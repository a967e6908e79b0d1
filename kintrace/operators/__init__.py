"""Domain-independent DataFrame operators. All of them tolerate heavily skewed keys."""
