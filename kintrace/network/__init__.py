"""Graph analyses beyond direct contacts: family and partner networks, and chains of index patients."""
