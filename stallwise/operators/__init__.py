"""DataFrame operators that handle heavy key skew and return exact results."""
