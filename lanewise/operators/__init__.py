"""Shared DataFrame operators. Each handles data skew, keeping work distributed even with a hot key."""
