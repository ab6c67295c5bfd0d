"""E-commerce event analytics that combine multiple operators."""
