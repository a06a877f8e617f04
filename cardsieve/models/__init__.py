"""Machine learning scoring models that complement the rule-based checks."""
