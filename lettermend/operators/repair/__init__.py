"""Schema-driven payload repair: individual rules and the chain that applies them in order."""
