"""Library tests. All logins, repositories and malformed inputs are synthetic."""
