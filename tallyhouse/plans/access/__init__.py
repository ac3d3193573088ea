"""Read-only access-control analysis of exported roles, objects and grants."""
