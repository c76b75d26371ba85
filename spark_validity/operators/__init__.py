"""DataFrame → DataFrame operators on validity-dated histories."""
